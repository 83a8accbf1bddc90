"""Regular-expression matches with their places, by built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: start and end count code points; the end is exclusive.
SPAN = "struct<kind:string,start:int,end:int,found:string,part:string>"


def find_spans(text: Column, kind: str, pattern: str, part: int = 0) -> Column:
    """All leftmost non-overlapping matches, as an array of ``SPAN``; ``part``: a group to keep with each.

    Splitting at the matches gives the text between them, and so each match's place.
    """
    between = F.split(text, pattern, -1)
    found = F.arrays_zip(between.alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(part)).alias("part"))

    def add(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["before"])
        end = start + F.length(x["found"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), x["found"].alias("found"), x["part"].alias("part"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span.cast(SPAN))).alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
    matched = F.filter(found, lambda x: x["found"].isNotNull())  # the last piece has no match after it
    return F.aggregate(matched, begin, add, lambda done: done["spans"])


def no_spans() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def overlapping(spans: Column, x: Column) -> Column:
    return F.exists(spans, lambda s: (s["start"] < x["end"]) & (x["start"] < s["end"]))
