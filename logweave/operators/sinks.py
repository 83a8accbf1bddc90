"""Idempotent keyed sinks on plain Parquet folders.

A keyed table is a folder of versions.  Rows are spread over ``buckets`` by
a hash of the key; each upsert writes one new version holding only the
buckets the batch touches, so a batch costs the size of the buckets it
touches rather than of the whole table::

    <target>/v=000000003-1f2e3d/__bucket=17/part-*.parquet
    <target>/v=000000003-1f2e3d/_SUCCESS

Every write attempt has its own folder (the suffix), so an attempt never
touches another's files.  The current table is, for every bucket, its files
in the newest committed version (one with ``_SUCCESS``) that holds the
bucket.  A failed attempt leaves no ``_SUCCESS`` and is ignored.

Streaming jobs pass the micro-batch id as ``epoch``: the batch writes version
``epoch + 1`` and a batch whose version is already committed is skipped, so a
micro-batch replayed after a failure is applied once -- also when it adds
increments to stored values.  Old versions stay in place as history.

Upserts write absolute values (never increments): rows of the batch replace
the rows with the same key.  A deletion is stored as a tombstone row that
readers skip, so every bucket a batch touches is rewritten in its version.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET = "__bucket"
DELETED = "__deleted"
DEFAULT_BUCKETS = 16
_VERSION_DIR = r"/(v=(\d+)(?:-[0-9a-f]+)?)"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def _glob(spark: SparkSession, pattern: str) -> list[str]:
    fs, jvm = _fs(spark, pattern)
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(pattern))
    return [] if found is None else [s.getPath().toString() for s in found]


def committed_versions(spark: SparkSession, target: str) -> list[int]:
    """Version numbers of the table that finished writing, oldest first."""
    return sorted({version for version, _ in _committed_dirs(spark, target)})


def _committed_dirs(spark: SparkSession, target: str) -> list[tuple[int, str]]:
    """(version, folder name) of every committed write attempt."""
    out = []
    for marker in _glob(spark, f"{target}/v=*/_SUCCESS"):
        m = re.search(_VERSION_DIR + r"/_SUCCESS$", marker)
        if m:
            out.append((int(m.group(2)), m.group(1)))
    return out


def _current_paths(spark: SparkSession, target: str) -> dict[int, str]:
    """Bucket number -> folder of its newest committed version."""
    committed = {name for _, name in _committed_dirs(spark, target)}
    latest: dict[int, tuple[int, str]] = {}
    for path in _glob(spark, f"{target}/v=*/{BUCKET}=*"):
        m = re.search(_VERSION_DIR + "/" + BUCKET + r"=(\d+)$", path)
        if not m or m.group(1) not in committed:
            continue
        version, bucket = int(m.group(2)), int(m.group(3))
        if bucket not in latest or latest[bucket][0] < version:
            latest[bucket] = (version, path)
    return {b: p for b, (_, p) in latest.items()}


def table_exists(spark: SparkSession, target: str) -> bool:
    """The table holds rows (an empty batch writes no version)."""
    return bool(_current_paths(spark, target))


def read_keyed_table(spark: SparkSession, target: str, schema=None) -> DataFrame:
    """The current rows of a keyed table."""
    paths = _current_paths(spark, target)
    if not paths:
        if schema is None:
            raise FileNotFoundError(f"no committed version under {target}")
        return spark.createDataFrame([], schema)
    rows = spark.read.option("mergeSchema", "true").parquet(*sorted(paths.values()))
    return rows.where(~F.coalesce(F.col(DELETED), F.lit(False))).drop(DELETED)


def key_bucket(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def epoch_applied(spark: SparkSession, target: str, epoch: int) -> bool:
    """The micro-batch ``epoch`` is already committed to the table."""
    return (epoch + 1) in committed_versions(spark, target)


def upsert_by_key(spark: SparkSession, batch: DataFrame, target: str, keys: Sequence[str],
                  delete: Column | None = None, buckets: int = DEFAULT_BUCKETS,
                  epoch: int | None = None) -> int | None:
    """Insert or replace ``batch`` rows by ``keys``; create the table when absent.

    ``batch`` must hold at most one row per key.  Rows where ``delete`` is
    true remove their key instead of being stored.  Columns new to the table
    are added (older rows read them as null).  With ``epoch`` (a micro-batch
    id) a batch already committed is skipped.  Returns the version written,
    or None when skipped or empty.
    """
    keys = list(keys)
    if epoch is not None and epoch_applied(spark, target, epoch):
        return None
    staged = batch.withColumn(BUCKET, key_bucket(keys, buckets)).withColumn(
        DELETED, F.coalesce(delete, F.lit(False)) if delete is not None else F.lit(False))
    staged = staged.persist()
    try:
        # The set of touched buckets is bounded by ``buckets``.
        touched = sorted(r[0] for r in staged.select(BUCKET).distinct().collect())
        if not touched:
            # An empty batch changes nothing, also when replayed.
            return None
        if epoch is not None:
            version = epoch + 1
        else:
            versions = committed_versions(spark, target)
            version = (versions[-1] + 1) if versions else 1
        current = _current_paths(spark, target)
        old_paths = [current[b] for b in touched if b in current]
        if old_paths:
            old = spark.read.option("mergeSchema", "true").parquet(*old_paths)
            old = old.withColumn(BUCKET, key_bucket(keys, buckets))
            kept = old.join(staged.select(*keys).distinct(), on=keys, how="left_anti")
            merged = kept.unionByName(staged, allowMissingColumns=True)
        else:
            merged = staged
        attempt = f"{target}/v={version:09d}-{uuid.uuid4().hex[:8]}"
        # One writer per bucket: each bucket of the version is one file, not
        # one file per upstream task.
        (merged.repartition(BUCKET).write.partitionBy(BUCKET)
               .mode("errorifexists").parquet(attempt))
        return version
    finally:
        staged.unpersist()
