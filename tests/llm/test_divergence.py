"""Source divergence against plain counting."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from logweave.llm.divergence import source_divergence

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
ASCII_LOWER = {i: i + 32 for i in range(65, 91)}


def _plain(docs, least):
    groups, counts, in_docs = defaultdict(set), defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        text, lang, source = text or "", lang or "", source or ""
        found = [t.translate(ASCII_LOWER) for t in TERM.findall(text)]
        groups[lang].add(source)
        counts[lang, source].update(found)
        in_docs[lang].update(set(found))
    rows = []
    for lang, sources in groups.items():
        kept = [t for t, n in in_docs[lang].items() if n >= least]

        def shares(count):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // total for t in kept}

        def far(p, q):
            return (p - q) ** 2 // (p + q)

        p = {s: shares(counts[lang, s]) for s in sources}
        q = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(sum(far(p[s][t], p[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(far(p[s][t], q[t]), t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, items in (("pair", pairs), ("term", terms)):
                ranked = sorted(items, key=lambda x: (-x[0], x[1].encode()))
                rows += [(lang, s, part, item, value, i) for i, (value, item) in enumerate(ranked, 1) if part == "pair" or i <= 10]
    return sorted(rows)


@pytest.mark.parametrize("tables, least, bits", [("sf0.001", 10, 64), ("odd", 2, 64), ("sf0.001", 3, 9)])
def test_equals_plain_counting(spark, data_dir, tables, least, bits):
    """With 9 bits nearly every digest is shared by several terms."""
    docs = spark.read.parquet(f"{data_dir}/{tables}/documents.parquet").selectExpr("*", "1 AS digest", "2 AS term", "3 AS size")
    expected = _plain([tuple(r) for r in docs.select("text", "lang", "source").collect()], least)
    assert sorted(map(tuple, source_divergence(docs, least, bits).collect())) == expected


def test_groups_without_terms_and_no_documents(spark):
    schema = "text string, lang string, source string"
    docs = spark.createDataFrame([(None, "x", "a"), ("123", "x", None), ("word " * 300_000, "y", "a")], schema)
    assert sorted(map(tuple, source_divergence(docs).collect())) == [("x", "", "pair", "a", 0, 1), ("x", "a", "pair", "", 0, 1)]
    assert source_divergence(spark.createDataFrame([], schema)).count() == 0
