"""Keyed Parquet sinks: create, replace, delete, evolve, and replay safely."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from logweave.operators.sinks import committed_versions, read_keyed_table, upsert_by_key


def _table(spark, target):
    return sorted(tuple(r) for r in read_keyed_table(spark, target).select("k", "v").collect())


def test_upsert_creates_replaces_and_is_idempotent(spark, scratch):
    target = f"{scratch}/t"
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    second = spark.createDataFrame([(2, "B"), (3, "c")], "k int, v string")
    upsert_by_key(spark, first, target, ["k"])
    upsert_by_key(spark, second, target, ["k"])
    assert _table(spark, target) == [(1, "a"), (2, "B"), (3, "c")]
    upsert_by_key(spark, second, target, ["k"])
    assert _table(spark, target) == [(1, "a"), (2, "B"), (3, "c")]


def test_deletions_remove_keys(spark, scratch):
    target = f"{scratch}/t"
    upsert_by_key(spark, spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), target, ["k"])
    batch = spark.createDataFrame([(1, None), (4, "d")], "k int, v string")
    upsert_by_key(spark, batch, target, ["k"], delete=F.col("v").isNull())
    assert _table(spark, target) == [(2, "b"), (4, "d")]


def test_replayed_epoch_is_applied_once(spark, scratch):
    target = f"{scratch}/t"
    batch = spark.createDataFrame([(1, "a")], "k int, v string")
    assert upsert_by_key(spark, batch, target, ["k"], epoch=0) == 1
    assert upsert_by_key(spark, batch, target, ["k"], epoch=0) is None
    assert committed_versions(spark, target) == [1]


def test_new_columns_are_added(spark, scratch):
    target = f"{scratch}/t"
    upsert_by_key(spark, spark.createDataFrame([(1, "a")], "k int, v string"), target, ["k"])
    upsert_by_key(spark, spark.createDataFrame([(2, "b", 5)], "k int, v string, w int"), target, ["k"],
                  buckets=1)
    rows = sorted(tuple(r) for r in read_keyed_table(spark, target).select("k", "v", "w").collect())
    assert rows == [(1, "a", None), (2, "b", 5)]


def test_uncommitted_attempt_is_ignored(spark, scratch):
    target = f"{scratch}/t"
    upsert_by_key(spark, spark.createDataFrame([(1, "a")], "k int, v string"), target, ["k"])
    # An attempt that never committed: data files without a _SUCCESS marker.
    spark.createDataFrame([(1, "zzz")], "k int, v string").withColumn("__bucket", F.lit(0)) \
        .write.partitionBy("__bucket").parquet(f"{target}/v=000000009-deadbeef")
    os.remove(f"{target}/v=000000009-deadbeef/_SUCCESS".removeprefix("file:"))
    assert _table(spark, target) == [(1, "a")]
