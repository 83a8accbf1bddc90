"""Word counts over text records: totals and the per-occurrence changelog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import word_tokens
from .running import Agg, running_aggregates

OFFSET_SLICE = 1 << 14


def words(df: DataFrame, value: str = "value", keep: tuple[str, ...] = ("log_offset",)) -> DataFrame:
    """One row per word occurrence with its 0-based ``position`` in the line."""
    return df.select(*keep, F.posexplode(word_tokens(F.col(value))).alias("position", "word"))


def word_count(df: DataFrame, value: str = "value") -> DataFrame:
    """Occurrences per word over all lines (partial counts per task, then one shuffle)."""
    return words(df, value, keep=()).groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))


def running_word_count(df: DataFrame, value: str = "value", slice_rows: int = OFFSET_SLICE) -> DataFrame:
    """For each occurrence in (offset, position) order, the word's count so far.

    Split by (word, offset range) so that a frequent word is spread over many tasks.
    """
    occ = words(df, value)
    bucket = F.floor(F.col("log_offset") / F.lit(slice_rows)).cast("long")
    run = running_aggregates(occ, ["word"], [F.col("log_offset"), F.col("position")], bucket,
                             [Agg("count", "sum", F.lit(1).cast("long"))])
    return run.select("log_offset", F.col("position").cast("int"), "word", "count")
