"""The prefix trie against one built conversation by conversation."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from logweave.llm import prefix_trie
from logweave.llm.prefix_trie import DoubleArray, conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def _plain(turns, more=()):
    """All nodes by direct search."""
    talks = {c: [] for c in [*more, *(t[0] for t in turns)]}
    for c, turn, role, text in sorted(turns, key=lambda t: (t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")):
        talks[c].append((role or "", text or ""))
    members = {}
    for c, said in talks.items():
        for d in range(len(said) + 1):
            members.setdefault(tuple(said[:d]), []).append(c)
    rows = []
    for node, convs in members.items():
        under = [n for n in members if n[:len(node)] == node]
        children = [n for n in under if len(n) == len(node) + 1]
        leaves = [n for n in under if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in under if n)
        ends = ",".join(map(str, sorted(c for c in convs if len(talks[c]) == len(node))))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children), len(leaves), saved,
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _talks(seed, convs=60, longest=9):
    """Made-up turns: few different ones, some numbers missing or repeated."""
    rng = random.Random(seed)
    return [(c, rng.choice([None, t, t, t, t]), rng.choice(["user", "bot", None]), rng.choice(["", None, "é", "yes", "no " * 5]))
            for c in range(convs) for t in range(rng.randrange(1, longest))]


@pytest.mark.parametrize("block, batch", [(256, 10_000), (2, 7)])
def test_equals_direct_search(spark, monkeypatch, block, batch):
    monkeypatch.setattr(prefix_trie, "BLOCK", block)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
    turns = _talks(block) + [(c, t, "user", f"same {t}") for c in range(100, 140) for t in range(6)]
    try:
        ids = spark.createDataFrame([(500,), (3,), (None,)], "conv_id long")
        found = conversation_trie(spark.createDataFrame(turns + [(None, 1, "user", "x")], SCHEMA), ids)
        assert _rows(found) == _plain(turns, [500])
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_extra_columns_one_long_talk_and_no_talks(spark):
    turns = [(1, t, "user", "é" * 3000 if t == 2 else "ok") for t in range(700)]
    df = spark.createDataFrame(turns, SCHEMA).selectExpr("*", "1 AS depth", "2 AS k1", "'x' AS block")
    nodes = _rows(conversation_trie(df))
    assert len(nodes) == 701 and {r[3] for r in nodes} == {1} and {r[6] for r in nodes} == {0}
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_double_array_keeps_sequences_apart():
    rng = random.Random(1)
    talks = [[rng.randrange(50) for _ in range(rng.randrange(1, 12))] for _ in range(500)]
    trie = DoubleArray(np.array([s for t in talks for s in t]), np.cumsum([0, *map(len, talks)]))
    nodes = {}
    for rows, _, after in trie.walk():
        for i, node in zip(rows, after):
            nodes.setdefault(int(node), set()).add(i)
    prefixes = {}
    for i, t in enumerate(talks):
        for d in range(1, len(t) + 1):
            prefixes.setdefault(tuple(t[:d]), set()).add(i)
    assert sorted(map(sorted, nodes.values())) == sorted(map(sorted, prefixes.values()))
