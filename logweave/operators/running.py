"""Running aggregates over a key's history, split so that hot keys scale.

A plain ``Window.partitionBy(key).orderBy(order)`` puts every row of a key
into one task.  When one key holds a large share of the log that task holds
it all.  :func:`running_aggregates` instead partitions by (key, bucket) where
``bucket`` is a coarse, order-preserving slice of the log (an hour of ingest
time, a range of offsets).  It computes

1. the running value inside each (key, bucket) segment,
2. one summary row per segment (a partial aggregate, so no segment is
   materialised), and
3. for every segment the carry-in from all earlier segments of its key, a
   window over the small summary table,

and combines carry-in with the in-segment value.  The join in step 3 is on
the same (key, bucket) columns the segment window is partitioned by, so the
large side is not shuffled a second time.  The summary is aggregated from
the input with map-side partial aggregation, so its shuffle carries one row
per (key, segment) per task rather than the rows themselves; the price is a
second read of the input (after any shared upstream shuffle, which Spark
reuses).

Supported kinds: ``sum`` (nulls count as 0), ``max``, ``min`` and ``last``
(latest non-null value in order).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "__segment"


@dataclass(frozen=True)
class Agg:
    name: str
    kind: str  # sum | max | min | last
    expr: Column


def _within(kind: str, expr: Column, w) -> Column:
    if kind == "sum":
        return F.sum(expr).over(w)
    if kind == "max":
        return F.max(expr).over(w)
    if kind == "min":
        return F.min(expr).over(w)
    if kind == "last":
        return F.last(expr, ignorenulls=True).over(w)
    raise ValueError(f"unknown running aggregate kind {kind!r}")


def _summary(kind: str, expr: Column, order_struct: Column) -> Column:
    if kind == "sum":
        return F.sum(expr)
    if kind == "max":
        return F.max(expr)
    if kind == "min":
        return F.min(expr)
    if kind == "last":
        return F.max_by(expr, F.when(expr.isNotNull(), order_struct))
    raise ValueError(kind)


def _carry(kind: str, col: Column, w) -> Column:
    if kind == "sum":
        return F.sum(col).over(w)
    if kind == "max":
        return F.max(col).over(w)
    if kind == "min":
        return F.min(col).over(w)
    return F.last(col, ignorenulls=True).over(w)


def _combine(kind: str, inner: Column, carry: Column) -> Column:
    if kind == "sum":
        return F.coalesce(inner, F.lit(0)) + F.coalesce(carry, F.lit(0))
    if kind == "max":
        return F.greatest(inner, carry)
    if kind == "min":
        return F.least(inner, carry)
    return F.coalesce(inner, carry)


def running_aggregates(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                       bucket: Column, aggs: Sequence[Agg],
                       include_current: bool = True) -> DataFrame:
    """Add one column per ``Agg``: its value over the key's rows up to each row.

    ``order`` must be a total order within a key and ``bucket`` must never
    decrease along it.  With ``include_current=False`` the current row is
    left out (the value "before" the row).
    """
    keys = list(keys)
    order = list(order)
    staged = df.withColumn(_BUCKET, bucket)
    for a in aggs:
        staged = staged.withColumn(f"__in_{a.name}", a.expr)

    end = Window.currentRow if include_current else -1
    w_seg = (Window.partitionBy(*keys, _BUCKET).orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, end))
    inside = staged
    for a in aggs:
        inside = inside.withColumn(f"__run_{a.name}", _within(a.kind, F.col(f"__in_{a.name}"), w_seg))

    order_struct = F.struct(*order)
    summary = staged.groupBy(*keys, _BUCKET).agg(
        *[_summary(a.kind, F.col(f"__in_{a.name}"), order_struct).alias(f"__seg_{a.name}")
          for a in aggs])
    # The summary has one row per (key, segment), so this window stays small
    # even for a key that holds much of the log.  Without keys (a global
    # sequence) it is the only window without a partition, and it runs over
    # the per-slice summary, never over the records.
    w_prev = (Window.partitionBy(*keys) if keys else Window).orderBy(_BUCKET) \
        .rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *keys, _BUCKET,
        *[_carry(a.kind, F.col(f"__seg_{a.name}"), w_prev).alias(f"__carry_{a.name}") for a in aggs])

    joined = inside.join(carry, on=[*keys, _BUCKET], how="left")
    out = joined
    for a in aggs:
        out = out.withColumn(a.name, _combine(a.kind, F.col(f"__run_{a.name}"),
                                              F.col(f"__carry_{a.name}")))
    drop = [_BUCKET] + [f"__{p}_{a.name}" for a in aggs for p in ("in", "run", "carry")]
    return out.drop(*drop)
