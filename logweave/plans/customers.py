"""Schema'd customer payload jobs over a folder of landed tables.

Payloads are tagged with the id of their writer schema; the registry table
``schema_versions`` holds the schemas.  Version 1 is the flat customer with
``automated_email``; version 2 drops it and adds ``phone_number`` and
``email``; version 3 is the nested customer with an address.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import schemas as S
from ..session import run_folder
from ..sources.avro import export_avro_as_json, read_avro_files, write_avro_files
from ..sources.tables import log_records, read_table

POSITION = ["log_partition", "log_offset"]
# Field added by the candidate schema of the compatibility audit.
LOYALTY_POINTS = {"name": "loyalty_points", "type": "int", "default": 0}


def _payloads(spark: SparkSession, folder: str) -> DataFrame:
    return S.with_parsed(log_records(read_table(spark, folder, "customer_payloads")))


def _text():
    return F.col("payload")


def _parsed():
    return F.col("__v")


def _registry(spark: SparkSession, folder: str) -> dict[int, dict]:
    return S.load_registry(read_table(spark, folder, "schema_versions"))


def _valid_under(spark: SparkSession, folder: str, schema_id: int, registry) -> DataFrame:
    payloads = _payloads(spark, folder)
    return payloads.where((F.col("schema_id") == schema_id)
                          & S.is_valid(_text(), _parsed(), registry[schema_id]))


def validate_customer_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Every payload checked against its writer schema, with the failing field
    paths; invalid payloads are written to a quarantine with their errors."""
    registry = _registry(spark, folder)
    errors = S.payload_errors(_text(), _parsed(), F.col("schema_id"), registry)
    checked = _payloads(spark, folder).select(*POSITION, "schema_id", "payload", errors.alias("errors"))
    base = run_folder(spark, "customer-validation")
    # Check each payload once; the quarantine and the result read the stored checks.
    checked.withColumn("valid", F.size("errors") == 0).write.parquet(f"{base}/checked")
    stored = spark.read.parquet(f"{base}/checked")
    stored.where(~F.col("valid")).write.parquet(f"{base}/quarantine")
    return stored.select(*POSITION, "schema_id", "valid", "errors")


def apply_customer_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Version-1 payloads as typed rows; an absent ``automated_email`` takes its default."""
    registry = _registry(spark, folder)
    v1 = registry[1]
    rows = _valid_under(spark, folder, 1, registry)
    return rows.select(*POSITION, *S.read_as(_parsed(), v1, v1))


def customers_as_v2(spark: SparkSession, folder: str) -> DataFrame:
    """Version-1 records read under the version-2 schema."""
    registry = _registry(spark, folder)
    rows = _valid_under(spark, folder, 1, registry)
    return rows.select(*POSITION, *S.read_as(_parsed(), registry[1], registry[2]))


def customers_as_v1(spark: SparkSession, folder: str) -> DataFrame:
    """Version-2 records read under the version-1 schema."""
    registry = _registry(spark, folder)
    rows = _valid_under(spark, folder, 2, registry)
    return rows.select(*POSITION, *S.read_as(_parsed(), registry[2], registry[1]))


def mixed_versions_as_v2(spark: SparkSession, folder: str) -> DataFrame:
    """Version-1 and version-2 records, each valid under its own schema, in the version-2 shape."""
    registry = _registry(spark, folder)
    payloads = _payloads(spark, folder)
    sid = F.col("schema_id")
    valid = (((sid == 1) & S.is_valid(_text(), _parsed(), registry[1]))
             | ((sid == 2) & S.is_valid(_text(), _parsed(), registry[2])))
    v1_cols = S.read_as(_parsed(), registry[1], registry[2])
    v2_cols = S.read_as(_parsed(), registry[2], registry[2])
    names = [f["name"] for f in registry[2]["fields"]]
    picked = [F.when(sid == 1, a).otherwise(b).alias(n) for a, b, n in zip(v1_cols, v2_cols, names)]
    return payloads.where(valid).select(*POSITION, "schema_id", *picked)


def read_mixed_customer_versions(spark: SparkSession, folder: str) -> DataFrame:
    """A topic mixing version-1 and version-2 records, all read as version 2."""
    return mixed_versions_as_v2(spark, folder)


def encode_customer_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Version-2 rows encoded as JSON payloads tagged with writer schema id 2."""
    registry = _registry(spark, folder)
    rows = mixed_versions_as_v2(spark, folder)
    names = [f["name"] for f in registry[2]["fields"]]
    return rows.select(*POSITION, F.lit(2).cast("long").alias("schema_id"),
                       S.encode(names).alias("payload"))


def audit_customer_schema_change(spark: SparkSession, folder: str) -> DataFrame:
    """Per writer schema id: stored records, and how many a candidate schema
    (version 2 plus ``loyalty_points`` defaulting to 0) could read."""
    registry = _registry(spark, folder)
    candidate = S.extend(registry[2], LOYALTY_POINTS)
    readable = S.is_valid(_text(), _parsed(), candidate)
    return _payloads(spark, folder).groupBy("schema_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(readable).alias("readable"),
        F.count_if(~readable).alias("unreadable"))


def normalize_nested_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Version-3 nested records conformed: text postcodes, defaults filled,
    millisecond signup times as timestamps."""
    registry = _registry(spark, folder)
    v3 = registry[3]
    rows = _valid_under(spark, folder, 3, registry)
    return rows.select(*POSITION, *S.read_as(_parsed(), v3, v3))


# Position fields carried along in the Avro records so rows can be matched to their payloads.
POSITION_FIELDS = [{"name": "log_partition", "type": "int"}, {"name": "log_offset", "type": "long"}]


def _v1_rows(spark: SparkSession, folder: str, registry) -> DataFrame:
    v1 = registry[1]
    rows = _valid_under(spark, folder, 1, registry)
    return rows.select(*POSITION, *S.read_as(_parsed(), v1, v1))


def write_customer_avro(spark: SparkSession, folder: str) -> DataFrame:
    """Valid version-1 customers written as deflate-9 Avro container files with
    the writer schema embedded, and read back.  Needs the spark-avro connector."""
    registry = _registry(spark, folder)
    writer = S.extend({**registry[1], "fields": POSITION_FIELDS}, *registry[1]["fields"])
    path = f"{run_folder(spark, 'customers-avro')}/v1"
    write_avro_files(_v1_rows(spark, folder, registry), path, writer)
    return read_avro_files(spark, path)


def read_customer_avro(spark: SparkSession, folder: str) -> DataFrame:
    """Version-1 Avro container files read with the version-2 reader schema
    (absent fields take the reader's defaults).  Needs the spark-avro connector."""
    registry = _registry(spark, folder)
    writer = S.extend({**registry[1], "fields": POSITION_FIELDS}, *registry[1]["fields"])
    reader = S.extend({**registry[2], "fields": POSITION_FIELDS}, *registry[2]["fields"])
    path = f"{run_folder(spark, 'customers-avro')}/v1"
    write_avro_files(_v1_rows(spark, folder, registry), path, writer)
    return read_avro_files(spark, path, reader)


def export_customer_json(spark: SparkSession, folder: str) -> DataFrame:
    """A whole Avro dataset of version-2 customers converted to JSON lines with
    nulls kept.  Needs the spark-avro connector."""
    registry = _registry(spark, folder)
    v2 = registry[2]
    writer = S.extend({**v2, "fields": POSITION_FIELDS}, *v2["fields"])
    rows = _valid_under(spark, folder, 2, registry).select(*POSITION, *S.read_as(_parsed(), v2, v2))
    base = run_folder(spark, "customers-export")
    write_avro_files(rows, f"{base}/avro", writer)
    export_avro_as_json(spark, f"{base}/avro", f"{base}/json")
    return spark.read.text(f"{base}/json").withColumnRenamed("value", "json")
