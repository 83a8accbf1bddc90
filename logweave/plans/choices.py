"""Colour choice jobs over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import choices as C
from ..sources.tables import log_order, log_records, read_table

# Log slice of the changelog's running counts.  Only three colours exist and
# the update sequence is global, so slices stay short (a minute of log time)
# to keep every window partition small however busy the log is.
MINUTE_MICROS = 60_000_000


def _kept(spark: SparkSession, folder: str) -> DataFrame:
    lines = log_records(read_table(spark, folder, "choice_lines"))
    return C.parse_choices(lines)


def parse_colour_choices(spark: SparkSession, folder: str) -> DataFrame:
    """Kept ``user,colour`` lines with their position."""
    return _kept(spark, folder).select("log_partition", "log_offset", "user", "colour")


def count_choice_records(spark: SparkSession, folder: str) -> DataFrame:
    """Kept choice lines per colour, every occurrence counting."""
    return C.count_by_key(_kept(spark, folder), "colour", "records")


def colour_counts_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose latest kept choice is each colour (0 allowed)."""
    return C.count_latest_values(_kept(spark, folder), log_order())


def colour_count_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Each update of the per-colour user counts as the choices arrive."""
    bucket = F.floor(F.unix_micros("ingest_ts") / F.lit(MINUTE_MICROS)).cast("long")
    return C.latest_value_changelog(_kept(spark, folder), log_order(), bucket)
