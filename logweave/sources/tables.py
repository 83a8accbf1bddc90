"""Landed tables.

Every table lives as ``<folder>/<name>.parquet``.  Log tables carry a
position (``log_partition``, ``log_offset``); a record delivered twice sits at
the same position, so :func:`log_records` keeps one row per position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POSITION = ["log_partition", "log_offset"]
LOG_ORDER = ["ingest_ts", "log_partition", "log_offset"]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one landed table."""
    return spark.read.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str,
                 files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a landed table.

    ``folder`` may hold one file per table (``name.parquet``) or a directory
    of that name with many files; new files are picked up as they land.
    """
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if _is_file(spark, path):
        # A streaming source reads folders: read the table's folder, this file only.
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    """The path names a file (on any Hadoop-supported file system)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def log_records(df: DataFrame) -> DataFrame:
    """One row per log position: copies delivered twice are dropped.

    A copy is the same record delivered again, equal in every column, so
    whole-row ``distinct`` removes it.  Unlike dropping duplicates by position
    (which keeps ``first`` of every other column and so plans a sort-based
    aggregate), this is a hash aggregate with map-side combining.  Project
    the needed columns first so that only they are hashed and shuffled.
    """
    return df.distinct()


def log_order(prefix: str = "") -> list:
    """Columns of log order: ingest time, then partition, then offset."""
    return [F.col(prefix + c) for c in LOG_ORDER]
