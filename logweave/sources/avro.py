"""Avro container files through Spark's Avro data source.

Writing embeds the writer schema in every file; reading resolves the stored
records to a reader schema (fields the writer lacked take the reader's
defaults).  These need the ``spark-avro`` connector on the class path
(``--packages org.apache.spark:spark-avro_2.13:<version>``); without it
:func:`avro_available` is false and the functions raise.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def avro_available(spark: SparkSession) -> bool:
    """Spark resolves the ``avro`` data source (the connector is deployed)."""
    jvm = spark.sparkContext._jvm
    try:
        jvm.org.apache.spark.sql.execution.datasources.DataSource.lookupDataSource(
            "avro", spark._jsparkSession.sessionState().conf())
        return True
    except Exception:
        return False


def _require(spark: SparkSession) -> None:
    if not avro_available(spark):
        raise RuntimeError("the spark-avro connector is not on the class path")


def write_avro_files(df: DataFrame, path: str, writer_schema: Mapping,
                     codec: str = "deflate", level: int = 9) -> None:
    """Write ``df`` as Avro container files under ``writer_schema``."""
    spark = df.sparkSession
    _require(spark)
    spark.conf.set("spark.sql.avro.deflate.level", str(level))
    (df.write.format("avro").option("avroSchema", json.dumps(writer_schema))
       .option("compression", codec).save(path))


def read_avro_files(spark: SparkSession, path: str, reader_schema: Mapping | None = None) -> DataFrame:
    """Rows of the Avro files under ``path``, resolved to ``reader_schema`` when given."""
    _require(spark)
    reader = spark.read.format("avro")
    if reader_schema is not None:
        reader = reader.option("avroSchema", json.dumps(reader_schema))
    return reader.load(path)


def export_avro_as_json(spark: SparkSession, source: str, target: str) -> None:
    """Convert a whole Avro dataset to JSON lines, writing null fields as null."""
    read_avro_files(spark, source).write.option("ignoreNullFields", "false").json(target)
