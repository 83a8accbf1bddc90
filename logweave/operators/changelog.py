"""Changelog tables: latest value per key, compaction and enrichment joins.

A changelog record replaces the previous value of its key; a null value
(a tombstone) deletes the key.  "Latest" means log order, given explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .running import Agg, running_aggregates

SEQ_SLICE = 1 << 16


def compact_changelog(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Last record per key as stored, tombstones included.

    A ``max_by`` aggregate: partial results are combined per task before
    the shuffle.  Compacting the output again changes nothing.
    """
    keys = list(keys)
    fields = [c for c in df.columns if c not in keys]
    last = df.groupBy(*keys).agg(F.max_by(F.struct(*fields), F.struct(*order)).alias("__last"))
    return last.select(*keys, *[F.col(f"__last.{c}").alias(c) for c in fields])


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  value: str = "value") -> DataFrame:
    """Current table: last record per key, keys whose last record is a tombstone removed."""
    return compact_changelog(df, keys, order).where(F.col(value).isNotNull())


def enrich(events: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Attach the current table row to each event (``how`` = inner or left).

    No broadcast hint: the lookup table grows with its keys.  With adaptive
    execution Spark broadcasts it when its measured size is under the
    threshold, and splits skewed keys of a sort-merge join otherwise.
    """
    return events.join(table, on=list(on), how=how)


def enrich_as_of(events: DataFrame, changes: DataFrame, key: str, order: str,
                 value: str, slice_rows: int = SEQ_SLICE) -> DataFrame:
    """Each event with the table value as it stood when the event arrived.

    Events and changes share one order column.  The value is that of the last
    change of the same key with a lower order, null when there is none or it
    is a tombstone; later changes never repair earlier events.  Both sides are
    unioned and scanned per (key, order range), so a busy key is split.
    """
    ev = events.withColumn("__change", F.lit(None).cast(f"struct<v:{_type(changes, value)}>")) \
               .withColumn("__is_event", F.lit(True))
    ch = changes.select(F.col(key), F.col(order),
                        F.struct(F.col(value).alias("v")).alias("__change")) \
                .withColumn("__is_event", F.lit(False))
    both = ev.unionByName(ch, allowMissingColumns=True)
    # Changes sort before events of the same order value, so "lower order"
    # only matters when orders can coincide.
    bucket = F.floor(F.col(order) / F.lit(slice_rows)).cast("long")
    scanned = running_aggregates(both, [key], [F.col(order), F.col("__is_event")], bucket,
                                 [Agg("__seen", "last", F.col("__change"))])
    return (scanned.where(F.col("__is_event"))
                   .withColumn("profile", F.col("__seen.v"))
                   .drop("__seen", "__change", "__is_event"))


def _type(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()
