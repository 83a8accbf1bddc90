"""Secrets in texts: known shapes, and strings that are too random to be words.

Passwords and keys with a name or a fixed shape are found by pattern.  Other
long strings are judged by the Shannon entropy of a window that slides over
them: the counts of the window's characters are kept up as one character
enters and one leaves, and the highest value is held against the limit of the
string's character class.  Strings on an allow-list are left out.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.spans import find_spans, joined, no_spans, overlapping

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*+[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}+"
HEX = r"[0-9a-f]{32,}+"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"

WINDOW = 20
#: A long string comes in parts of this length, each with the beginning of the next, so that every window lies in one.
PART = 256
_PARTS = rf"(?s)(?=(.{{1,{PART + WINDOW - 1}}})).{{1,{PART}}}"
#: Lowest entropy, in bits a character, of a window of each class.
LIMITS = {"hex": 3.2, "letters_digits": 3.6, "base64": 3.7}
#: Long strings that are no secrets: UUIDs, dates, paths of plain words, rulers.
ALLOWED = (r"^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$|^[0-9]{4}-[0-9]{2}-[0-9]{2}|^(?:[A-Za-z]*+[/_=-])*+[A-Za-z]*+[0-9]{0,4}$"
           r"|(?i)example|sample|placeholder|localhost")

#: c * log2(c) for each count that a window can have.
_TERMS = [c * math.log2(c) if c else 0.0 for c in range(WINDOW + 1)]


def highest_entropy(string: Column) -> Column:
    """The highest entropy, in bits a character, of any ``WINDOW`` characters in a row; 0 for a shorter string.

    A window of w characters with counts c has log2(w) - sum(c * log2(c)) / w
    bits.  As it moves on, only the counts of the character that enters and
    of the one that leaves change, and the sum follows from these two.
    """
    terms = F.array(*map(F.lit, _TERMS))

    def count(letter: Column, start: Column, length: Column) -> Column:
        inside = F.substring(string, start, length)
        return F.length(inside) - F.length(F.replace(inside, letter, F.lit("")))

    def change(i: Column) -> Column:
        before = F.least(i - 1, F.lit(WINDOW - 1))
        there = count(F.substring(string, i, F.lit(1)), i - before, before)
        comes = terms[there + 1] - terms[there]
        gone = count(F.substring(string, i - WINDOW, F.lit(1)), i - WINDOW, F.lit(WINDOW))
        return F.struct(i.alias("i"), F.when(i > WINDOW, comes + terms[gone - 1] - terms[gone]).otherwise(comes).alias("by"))

    def move(state: Column, x: Column) -> Column:
        total = state["total"] + x["by"]
        return F.struct(total.alias("total"), F.when(x["i"] < WINDOW, state["least"]).otherwise(F.least(state["least"], total)).alias("least"))

    begin = F.struct(F.lit(0.0).alias("total"), F.lit(_TERMS[WINDOW]).alias("least"))
    return F.aggregate(F.transform(F.sequence(F.lit(1), F.length(string)), change), begin, move,
                       lambda state: math.log2(WINDOW) - state["least"] / WINDOW)


def _is_random(s: Column) -> Column:
    """Whether the entropy exceeds the limit of the string's character class."""
    limit = (F.when(s.rlike("^[0-9a-fA-F]*$"), LIMITS["hex"]).when(s.rlike("^[A-Za-z0-9]*$"), LIMITS["letters_digits"])
             .otherwise(LIMITS["base64"]))
    parts = F.regexp_extract_all(s, F.lit(_PARTS), F.lit(1))
    return F.exists(parts, lambda part: highest_entropy(part) >= limit)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Find secrets in every whole text.

    Adds ``base`` (matches of the known shapes) and ``spans`` (these and the
    high-entropy strings), arrays of kind, start, end (code points) and found,
    by start, then kind.  Columns of those names are replaced.  Null and empty
    texts have none; repeated rows are scanned alike.
    """
    text = F.coalesce("text", F.lit(""))
    kinds = F.array(*map(F.lit, ["assign", "access", "hex", "entropy"]))

    def ordered(spans: Column) -> Column:
        return F.array_sort(spans, lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(
            F.array_position(kinds, a["kind"]).cast("int") - F.array_position(kinds, b["kind"]).cast("int")))

    found = docs.drop("base", "spans").withColumn("_assign", F.when(
        text.rlike(r"(?i)(?:passw|secret|token|api_?key)[a-z]*+[\"']?\x20*+[:=]"), F.filter(find_spans(text, "assign", ASSIGN, 2), lambda s: F.length(s["part"]) >= 8)).otherwise(no_spans()))
    found = found.withColumn("_access", F.when(text.contains("AKIA"), find_spans(text, "access", ACCESS)).otherwise(no_spans()))
    found = found.withColumn("_long", F.when(text.rlike(CANDIDATE), find_spans(text, "entropy", CANDIDATE)).otherwise(no_spans()))
    found = found.withColumn("_hex", F.when(text.rlike(HEX), find_spans(text, "hex", HEX)).otherwise(no_spans()))
    found = found.withColumn("base", ordered(F.concat("_assign", "_access", "_hex")))
    random = F.filter("_long", lambda s: s["found"].rlike("[0-9]") & s["found"].rlike("[A-Za-z]") & ~s["found"].rlike(ALLOWED)
                      & ~overlapping(F.col("base"), s) & _is_random(s["found"]))
    return found.withColumn("spans", ordered(F.concat("base", random))).drop("_assign", "_access", "_long", "_hex")
