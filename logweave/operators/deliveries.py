"""Which log positions a stream has taken in, kept as ranges of offsets.

A log without gaps needs one range for each partition, however long it is, so
what is remembered grows with the gaps and not with the records.  Both steps
cut a partition into slices of offsets (see :mod:`logweave.operators.running`),
so a log that has one busy partition is still worked on by many tasks.

Ranges have the columns log_partition, first_offset and last_offset (inclusive).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .running import Agg, running_aggregates

SLICE = 1 << 16
RANGES = "log_partition int, first_offset bigint, last_offset bigint"


def _running(rows: DataFrame, tie: Column, agg: Agg, include_current: bool = True) -> DataFrame:
    return running_aggregates(rows, ["log_partition"], [F.col("first_offset"), tie], F.floor(F.col("first_offset") / SLICE),
                              [agg], include_current)


def undelivered(batch: DataFrame, ranges: DataFrame | None) -> DataFrame:
    """The batch's records at positions outside the ranges, one for each position."""
    batch = batch.dropDuplicates(["log_partition", "log_offset"])
    if ranges is None:
        return batch
    places = batch.select("log_partition", F.col("log_offset").alias("first_offset"), F.col("log_offset").alias("last_offset"),
                          F.lit(None).cast("bigint").alias("reach"))
    known = ranges.select("log_partition", "first_offset", "last_offset", F.col("last_offset").alias("reach"))
    reached = _running(places.unionByName(known), F.col("reach").isNull(), Agg("upto", "max", F.col("reach")))
    seen = reached.where("reach IS NULL AND upto >= first_offset").select("log_partition", F.col("first_offset").alias("log_offset"))
    return batch.join(seen, ["log_partition", "log_offset"], "left_anti")


def add_positions(ranges: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The ranges with the batch's positions added; neighbours become one range."""
    spans = batch.select("log_partition", F.col("log_offset").alias("first_offset"), F.col("log_offset").alias("last_offset")).distinct()
    if ranges is not None:
        spans = spans.unionByName(ranges).distinct()
    spans = _running(spans, F.col("last_offset"), Agg("upto", "max", F.col("last_offset")), include_current=False)
    begins = F.when(F.col("upto") + 1 >= F.col("first_offset"), 0).otherwise(1).cast("long")
    spans = _running(spans.withColumn("begins", begins), F.col("last_offset"), Agg("number", "sum", F.col("begins")))
    return spans.groupBy("log_partition", "number").agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset")).drop("number")
