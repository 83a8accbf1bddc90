"""Keyed log records and text lines.

A log record has a nullable key and value (bytes), a topic, a partition, an
offset and a timestamp -- the shape Spark's Kafka source produces.  The same
functions work on a Kafka topic (when the Kafka connector is on the class
path) and on Parquet tables of that shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]


def read_topic(spark: SparkSession, servers: str, topics: str, streaming: bool = False,
               starting: str = "earliest") -> DataFrame:
    """Records of ``topics`` from the earliest offset, via Spark's Kafka source."""
    reader = spark.readStream if streaming else spark.read
    return (reader.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topics).option("startingOffsets", starting).load())


def scan_records(records: DataFrame) -> DataFrame:
    """Decode byte keys and values as UTF-8 text (a null key stays null)."""
    return records.select(
        "topic", "partition", "offset", "timestamp",
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def as_records(df: DataFrame, topic: str, key: str = "key", value: str = "value",
               partition: str = "log_partition", offset: str = "log_offset",
               timestamp: str = "ingest_ts") -> DataFrame:
    """Rows of a landed log table in record shape, key and value as UTF-8 bytes."""
    return df.select(
        F.lit(topic).alias("topic"), F.col(partition).alias("partition"),
        F.col(offset).alias("offset"), F.col(timestamp).alias("timestamp"),
        F.encode(F.col(key), "UTF-8").alias("key"), F.encode(F.col(value), "UTF-8").alias("value"))


def replay_range(df: DataFrame, partition: int, start: int, n: int,
                 partition_col: str = "log_partition", offset_col: str = "log_offset") -> DataFrame:
    """The first ``n`` records of one partition at or after offset ``start``.

    Offsets need not be consecutive (compacted logs have gaps), so this takes
    the ``n`` lowest offsets rather than the range ``start .. start + n``.
    The filter reaches the Parquet scan; the limit is a bounded top-n.
    """
    selected = df.where((F.col(partition_col) == partition) & (F.col(offset_col) >= start))
    return selected.orderBy(offset_col).limit(n)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the UTF-8 text files under ``path`` (column ``value``)."""
    return spark.read.text(path)


def stream_text_lines(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Streaming form of :func:`read_text_lines`: files added later are picked up."""
    reader = spark.readStream
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.text(path)


def write_records(df: DataFrame, target: str, key: str | None, value, partitions: int,
                  order: list[str] | None = None, kafka_servers: str | None = None) -> None:
    """Publish rows as keyed records.

    ``value`` is a column name or expression (a string, a number, or
    ``to_json(struct(...))``).  Equal keys go to the same partition, a
    function of the key alone.  With ``kafka_servers`` the records go to topic
    ``target`` through Spark's Kafka sink; otherwise to Parquet under
    ``target`` laid out by partition, each partition sorted by ``order``.
    """
    value_col = F.col(value) if isinstance(value, str) else value
    key_col = F.col(key).cast("string") if key else F.lit(None).cast("string")
    partition = (F.pmod(F.xxhash64(key_col), F.lit(partitions)) if key
                 else F.pmod(F.monotonically_increasing_id(), F.lit(partitions)))
    records = df.select(*(order or []), key_col.alias("key"), value_col.cast("string").alias("value"),
                        partition.cast("int").alias("partition"))
    if kafka_servers:
        (records.select("key", "value", "partition").write.format("kafka")
         .option("kafka.bootstrap.servers", kafka_servers).option("topic", target).save())
        return
    laid_out = records.repartition(partitions, "partition")
    if order:
        laid_out = laid_out.sortWithinPartitions("partition", *order)
    laid_out.drop(*(order or [])).write.partitionBy("partition").parquet(target)
