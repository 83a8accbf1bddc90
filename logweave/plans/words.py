"""Text line jobs over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import envelope as EV
from ..operators import words as W
from ..sources.tables import read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_lines")


def word_count_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every word over all lines, case-insensitively."""
    return W.word_count(_lines(spark, folder))


def word_count_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """For each word occurrence in log order, the word's count so far."""
    return W.running_word_count(_lines(spark, folder))


def wrap_json_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Each line as JSON with a string schema and the line as payload."""
    return _lines(spark, folder).select("log_offset", EV.wrap(F.col("value")).alias("json"))
