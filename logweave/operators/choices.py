"""Colour choices: ``user,colour`` lines to each user's latest choice and the
number of users per colour, as a snapshot and as a changelog.

A line counts when it has a comma and a non-empty second field naming an
allowed colour; both fields are lower-cased and not trimmed.  A line that
does not count leaves the user's earlier choice standing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import CHOICE_COLOURS, choice_colour, choice_user, is_kept_choice
from .running import Agg, running_aggregates

HOUR_MICROS = 3_600_000_000


def parse_choices(df: DataFrame, value: str = "value", allowed=CHOICE_COLOURS) -> DataFrame:
    """Kept lines with ``user`` and ``colour`` added."""
    v = F.col(value)
    return (df.where(is_kept_choice(v, allowed))
              .withColumn("user", choice_user(v)).withColumn("colour", choice_colour(v)))


def count_by_key(df: DataFrame, key: str, name: str = "count") -> DataFrame:
    """Occurrences per key; every record counts and null keys are dropped."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def count_latest_values(choices: DataFrame, order: list[Column], key: str = "user",
                        value: str = "colour", name: str = "users") -> DataFrame:
    """Keys whose latest value is each value; a value that lost all its keys stays at 0."""
    latest = choices.groupBy(key).agg(F.max_by(F.col(value), F.struct(*order)).alias(value))
    counts = latest.groupBy(value).agg(F.count(F.lit(1)).alias(name))
    # Every value chosen at least once; a handful of rows (the allowed colours).
    seen = choices.select(value).distinct()
    return seen.join(counts, on=value, how="left").select(
        value, F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name))


def latest_value_changelog(choices: DataFrame, order: list[Column], bucket: Column,
                           key: str = "user", value: str = "colour") -> DataFrame:
    """Every update of the per-value key counts, in order: when a key changes,
    minus one for its old value, then plus one for the new one (also when
    unchanged).  Returns ``seq`` (1..n), ``colour`` and ``users``.

    Each step is a running aggregate split by (key or value, time slice), so
    neither a busy user nor a popular colour lands in one task.
    """
    staged = choices.withColumn("__bucket", bucket)
    order_names = [f"__o{i}" for i in range(len(order))]
    for n, o in zip(order_names, order):
        staged = staged.withColumn(n, o)
    prev = running_aggregates(staged, [key], [F.col(n) for n in order_names], F.col("__bucket"),
                              [Agg("__prev", "last", F.col(value))], include_current=False)
    deltas = F.array(
        F.struct(F.col("__prev").alias("v"), F.lit(-1).alias("d"), F.lit(0).alias("sub")),
        F.struct(F.col(value).alias("v"), F.lit(1).alias("d"), F.lit(1).alias("sub")))
    updates = (prev.select(*order_names, "__bucket", F.inline(deltas))
                   .where(F.col("v").isNotNull()))
    upd_order = [F.col(n) for n in order_names] + [F.col("sub")]
    counted = running_aggregates(updates, ["v"], upd_order, F.col("__bucket"),
                                 [Agg("users", "sum", F.col("d").cast("long"))])
    numbered = running_aggregates(counted, [], upd_order, F.col("__bucket"),
                                  [Agg("seq", "sum", F.lit(1).cast("long"))])
    return numbered.select("seq", F.col("v").alias(value), F.col("users").cast("long").alias("users"))
