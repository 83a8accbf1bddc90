"""Personal data in texts, by labelers whose votes are weighed without labels.

Patterns propose spans: mail and IP addresses, card and phone numbers.  Three
labelers vote on each: one by its exact form, one by lists of known issuers,
country codes and domains, one by the words around it; each may abstain.
Expectation-maximisation over the counts of all vote patterns estimates how
reliable every labeler is.  Its posteriors then train the final classifier,
naive Bayes on the votes and the span's surroundings.  Spans of a full and
checked form stay whatever it says; it decides on the others.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.spans import find_spans, no_spans, overlapping
from logweave.llm.stored import stored

KINDS = ["email", "ip", "card", "phone"]
# Possessive quantifiers, and a beginning only where a run begins, keep long runs linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Narrower forms, for numbers that stand so close to others that the patterns above run on.
CLOSE = {
    "card": r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}([\x20-])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])",
    "phone": r"\+[0-9]{1,3}[\x20-]?\(?[0-9]{2,4}\)?[\x20-]?[0-9]{3,4}[\x20-][0-9]{4}(?![0-9])",
}
#: Issuers' first digits, country codes in use for long, and top-level domains.
KNOWN = {
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)",
    "phone": r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
    "email": r"(?i)\.(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$",
    "ip": r"^(?!0|127\.|22[4-9]|2[3-5][0-9])",
}
#: Words near a span that speak for its kind, and words that speak against any.
NEAR = {
    "card": r"(?i)card|visa|carte|karte|tarjeta|payment|credit", "phone": r"(?i)phone|call|mobile|fax|telef|\btel\b",
    "email": r"(?i)mail|contact|write|correo", "ip": r"(?i)\bip\b|server|host|address|login",
}
AGAINST = r"(?i)isbn|version|\bsku\b|order (?:no|id)|invoice|build"
LABELERS = ["form", "list", "context"]


def _digits(s: Column) -> Column:
    return F.regexp_replace(s, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits has a right check digit."""
    back = F.reverse(number)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(back, i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).when(digit > 4, digit * 2 - 9).otherwise(digit * 2)

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


def _valid(kind: str, s: Column) -> Column:
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        part = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return s.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "phone":
        return F.length(_digits(s)).between(9, 15)
    return F.length(_digits(s)).between(13, 19) & luhn(_digits(s))


def _passes(kind: str):
    return lambda s: _valid(kind, s["found"])


def _apart_from(spans: str):
    return lambda s: ~overlapping(F.col(spans), s)


def propose(docs: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """``base``: spans of full form in ``_text``; ``close``: those that only the narrower forms give."""
    text = F.col("_text")
    digits = text.rlike("[0-9][^A-Za-z]{5}")
    worth = {"email": text.contains("@"), "ip": digits, "card": digits, "phone": text.contains("+")}
    found = docs
    for kind in KINDS:
        spans = F.filter(find_spans(text, kind, PATTERNS[kind]), _passes(kind))
        found = found.withColumn(f"_{kind}", F.when(worth[kind], spans).otherwise(no_spans()))
    for kind in CLOSE:
        spans = F.filter(F.filter(find_spans(text, kind, CLOSE[kind]), _passes(kind)), _apart_from(f"_{kind}"))
        found = found.withColumn(f"_close_{kind}", F.when(worth[kind], spans).otherwise(no_spans()))

    def with_surroundings(spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(
            s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["found"].alias("found"),
            F.substring(text, F.greatest(s["start"] - 39, F.lit(1)), F.least(s["start"], F.lit(40))).alias("before"),
            F.substring(text, s["end"] + 1, F.lit(40)).alias("after")))

    return found.select(*keep, with_surroundings(F.concat(*(f"_{k}" for k in KINDS))).alias("base"),
                        with_surroundings(F.concat(*(f"_close_{k}" for k in CLOSE))).alias("close"))


def _case(kind: Column, of: dict[str, Column]) -> Column:
    out = F.lit(None)
    for name, value in of.items():
        out = F.when(kind == name, value).otherwise(out)
    return out


def votes(s: Column) -> dict[str, Column]:
    """Votes on a span with its surroundings: 1 for, 0 against, null for no opinion."""
    kind, found, before, after = s["kind"], s["found"], s["before"], s["after"]
    around = F.concat_ws(" ", before, after)
    touches = before.rlike(r"[\p{L}0-9]$") | after.rlike(r"^[\p{L}0-9]")
    tidy = _case(kind, {
        "card": found.rlike(r"^[0-9]{13,19}$|^(?:[0-9]{4}[\x20-]){3}[0-9]{4}$"), "phone": found.rlike(f"^{CLOSE['phone']}$"),
        "email": F.length(found) < 80, "ip": ~found.rlike(r"(?:^|\.)0[0-9]")})
    return {
        "form": (tidy & ~touches).cast("int"),
        "list": _case(kind, {k: found.rlike(p) for k, p in KNOWN.items()}).cast("int"),
        "context": F.when(around.rlike(AGAINST), 0).when(_case(kind, {k: around.rlike(p) for k, p in NEAR.items()}), 1),
        "ends": F.when(after.rlike(r"^[\s.,;:!?)]|^$"), 1).otherwise(0)}


def weigh_labelers(patterns: list[tuple[tuple[int | None, ...], int]], rounds: int = 50) -> dict[tuple, float]:
    """Posterior of each vote pattern, from (votes, count) pairs, by expectation-maximisation.

    Labelers err independently, each with its own rates for true and for false spans.
    """
    share, right = 0.8, [(0.8, 0.3)] * len(patterns[0][0]) if patterns else []
    belief: dict[tuple, float] = {}
    for _ in range(rounds):
        for votes, _count in patterns:
            true, false = math.log(share), math.log(1 - share)
            for v, (p, q) in zip(votes, right):
                if v is not None:
                    true, false = true + math.log(p if v else 1 - p), false + math.log(q if v else 1 - q)
            belief[votes] = 1 / (1 + math.exp(min(500.0, false - true)))
        total = sum(n for _, n in patterns)
        # Priors worth ten spans keep every rate inside (0, 1) and labelers better than chance at first.
        share = (8 + sum(n * belief[v] for v, n in patterns)) / (10 + total)
        rates = []
        for i in range(len(right)):
            seen = [(v[i], n, belief[v]) for v, n in patterns if v[i] is not None]
            rates.append(((8 + sum(n * b for v, n, b in seen if v)) / (10 + sum(n * b for _, n, b in seen)),
                          (3 + sum(n * (1 - b) for v, n, b in seen if v)) / (10 + sum(n * (1 - b) for _, n, b in seen))))
        right = rates
    return belief


def train_classifier(spans: DataFrame) -> list[str]:
    """The accepted combinations of kind, votes and surroundings, learnt from the counts of all spans.

    ``spans``: a column ``span``.  There can be 4 * 3 ** 3 * 2 combinations at most.
    """
    features = [*LABELERS, "ends"]
    voted = spans.select(F.col("span.kind").alias("kind"), *(v.alias(f) for f, v in votes(F.col("span")).items()))
    counts = [(r["kind"], tuple(r[f] for f in features), r["count"]) for r in voted.groupBy("kind", *features).count().collect()]
    accepted = []
    for kind in KINDS:
        rows = [(f, n) for k, f, n in counts if k == kind]
        by_votes: dict[tuple, int] = defaultdict(int)
        for f, n in rows:
            by_votes[f[:-1]] += n
        belief = weigh_labelers(sorted(by_votes.items(), key=str))
        true, false, mass = defaultdict(lambda: 1.0), defaultdict(lambda: 1.0), [2.0, 2.0]
        for f, n in rows:
            b = belief[f[:-1]]
            mass = [mass[0] + n * b, mass[1] + n * (1 - b)]
            for i, v in enumerate(f):
                true[i, v] += n * b
                false[i, v] += n * (1 - b)
        for f, _ in rows:
            odds = math.log(mass[0] / mass[1]) + sum(math.log(true[i, v] / (mass[0] + 1)) - math.log(false[i, v] / (mass[1] + 1)) for i, v in enumerate(f))
            if odds > 0:
                accepted.append("|".join([kind, *("-" if v is None else str(v) for v in f)]))
    return accepted


def find_personal_data(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Find personal data in every whole text.

    Returns the columns ``keep``, ``base`` (spans of full and checked form)
    and ``spans`` (these and the ones that the classifier accepts), arrays of
    kind, start, end (code points), found, before and after, by kind, then
    start; a row for each input row.  Null and empty texts have none.
    """
    proposed = stored(propose(docs.select(*keep, F.coalesce("text", F.lit("")).alias("_text")), keep), "personal-data")
    both = F.concat("base", "close")
    accepted = train_classifier(proposed.where(F.size(both) > 0).select(F.explode(both).alias("span")))

    def accept(s: Column) -> Column:
        return F.concat_ws("|", s["kind"], *(F.coalesce(v.cast("string"), F.lit("-")) for v in votes(s).values())).isin(accepted)

    kinds = F.array(*map(F.lit, KINDS))

    def order(a: Column, b: Column) -> Column:
        by_kind = F.array_position(kinds, a["kind"]) - F.array_position(kinds, b["kind"])
        return F.when(by_kind != 0, by_kind.cast("int")).otherwise(a["start"] - b["start"])

    added = F.when(F.size("close") > 0, F.filter("close", accept)).otherwise(F.col("close"))
    return proposed.select(*keep, "base", F.array_sort(F.concat("base", added), order).alias("spans"))
