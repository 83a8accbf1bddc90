"""Removal of repeated strings against a set of all strings seen so far."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from logweave.llm import suffix_dedup
from logweave.llm.suffix_dedup import LENGTH, remove_repeats, repeated_strings

SCHEMA = "doc_id long, text string"


def _plain(docs):
    seen, out = set(), []
    for doc_id, text in sorted(docs, key=lambda d: (d[0] is not None, d[0] or 0)):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - LENGTH + 1):
            string = data[i:i + LENGTH]
            if string in seen:
                gone[i:i + LENGTH] = b"\1" * LENGTH
            seen.add(string)
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((doc_id, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return sorted(out, key=repr)


def _found(df):
    return sorted(((*r[:4], bytes(r[4])) for r in df.collect()), key=repr)


def _copied(seed, docs=60):
    """Made-up texts that copy parts of one another, with a common line and long runs of one letter."""
    rng = random.Random(seed)
    out = []
    for _ in range(docs):
        parts = []
        for _ in range(rng.randrange(6)):
            kind = rng.randrange(6)
            source = rng.choice(out) if out else ""
            at = rng.randrange(len(source) + 1)
            parts.append([source[at:at + rng.randrange(80, 400)], "é" * rng.randrange(90), "a" * rng.randrange(260), "ab" * rng.randrange(130),
                          "This line, of some ninety bytes, stands in very many documents: all rights are reserved.",
                          "".join(rng.choices("abcdefgh ", k=rng.randrange(300)))][kind])
        out.append("".join(parts))
    return [(i, t) for i, t in enumerate(out)]


@pytest.mark.parametrize("seed, crowded, batch", [(1, 10_000, 10_000), (2, 2, 3), (3, 10_000, 2)])
def test_equals_plain_search(spark, monkeypatch, seed, crowded, batch):
    monkeypatch.setattr(suffix_dedup, "CROWDED", crowded)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
    docs = _copied(seed) + [(None, "first of all " * 20), (1000, "first of all " * 20), (1001, None), (1002, "")]
    try:
        df = spark.createDataFrame(docs, SCHEMA).repartition(5).selectExpr("*", "1 AS gram", "2 AS place", "3 AS doc")
        assert _found(remove_repeats(df)) == _plain(docs)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_equals_plain_search_on_documents(spark, data_dir, tables):
    docs = spark.read.parquet(f"{data_dir}/{tables}/documents.parquet").select("doc_id", "text")
    assert _found(remove_repeats(docs)) == _plain([tuple(r) for r in docs.collect()])


def test_repeated_rows_shared_ids_and_no_rows(spark):
    one, two = "one text " * 30, "".join(random.Random(5).choices("xyz ", k=150))
    rows = [(1, one), (1, one), (1, two), (2, two)]
    found = _found(remove_repeats(spark.createDataFrame(rows, SCHEMA)))
    assert found[1] == found[2] and found[1][:2] == (1, 270)  # what repeats inside the text is still cut
    assert sorted(r[2] for r in found if r[1] == 150) == [0, 150]
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_sorted_strings_find_every_older_equal():
    rng = random.Random(4)
    pieces = ["".join(rng.choices("ab", weights=[30, 1], k=LENGTH)) for _ in range(400)]
    data = np.frombuffer("".join(pieces).encode(), np.uint8)
    start = np.arange(0, len(data), LENGTH)
    found = repeated_strings(np.zeros(len(start), np.int64), np.arange(len(start)), data, start)
    assert found.tolist() == [p in pieces[:i] for i, p in enumerate(pieces)] and found.any() and not found.all()


def test_strings_sorted_in_parts(monkeypatch):
    """Few bytes at a time, with grams that go on from one part to the next."""
    rng = random.Random(6)
    pieces = sorted((rng.randrange(4), i, "".join(rng.choices("ab", weights=[40, 1], k=LENGTH + 4)).encode()) for i in range(300))
    batches = [pa.RecordBatch.from_arrays([pa.array([g for g, _, _ in some]), pa.array([d for _, d, _ in some]),
                                           pa.array([5] * len(some)), pa.array([b for _, _, b in some], pa.binary())],
                                          ["gram", "doc", "place", "bytes"]) for some in (pieces[i:i + 7] for i in range(0, 300, 7))]

    def removed(size):
        monkeypatch.setattr(suffix_dedup, "SORTED_BYTES", size)
        rows = [r for b in suffix_dedup._sort_strings(iter(batches)) for r in b.to_pylist()]
        return {(r["doc"], i) for r in rows for i in range(r["start"], r["end"] - LENGTH + 1)}

    assert removed(1500) == removed(1 << 30) != set()
