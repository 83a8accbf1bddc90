"""Produce-request bodies: ``{value_schema?, records: [{key?, value, partition?}]}``.

The content type names the value encoding: base64 bytes (binary), any JSON
(json) or Avro's JSON form, where a union value is tagged with its branch
type, e.g. ``{"int": 25}`` (avro).  Each record becomes one row with its
value as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import jsonpaths as J

# Avro JSON tags a union branch of a primitive type with the type's name.
AVRO_PRIMITIVE_TAGS = ("null", "boolean", "int", "long", "float", "double", "bytes", "string")

# The possessive repetitions keep the matcher from going one call deeper for each character.
_SCALAR = r'"(?:[^"\\]++|\\.)*+"|-?[0-9][0-9.eE+-]*|true|false|null'
_TAGGED = r'\{\s*"(?:' + "|".join(AVRO_PRIMITIVE_TAGS) + r')"\s*:\s*(' + _SCALAR + r')\s*\}'


def content_format(content_type: Column) -> Column:
    """binary, json or avro from a content type such as 'application/vnd.x.avro.v2+json'."""
    found = F.regexp_extract(content_type, r"\.(binary|json|avro)\.", 1)
    return F.when(found != "", found)


def untag_avro_unions(json_text: Column) -> Column:
    """Replace each tagged primitive union value such as {"int": 25} by 25."""
    return F.regexp_replace(json_text, _TAGGED, "$1")


def parse_requests(requests: DataFrame) -> DataFrame:
    """Add ``__v`` and ``reason``: null for an object body with a records array."""
    parsed = F.col("__v")
    records_type = J.json_type(F.try_variant_get(parsed, "$.records", "variant"))
    reason = (F.when(parsed.isNull(), F.lit("unreadable_json"))
              .when(~J.is_object(F.col("body"), parsed), F.lit("not_an_object"))
              .when(F.coalesce(records_type, F.lit("")) != "ARRAY", F.lit("no_records_array")))
    return requests.withColumn("__v", J.parse(F.col("body"))).withColumn("reason", reason)


def record_rows(parsed: DataFrame) -> DataFrame:
    """One row per element of ``records`` with decoded key and value text."""
    ok = parsed.where(F.col("reason").isNull()).withColumn("format", content_format(F.col("content_type")))
    items = ok.select("request_id", "format",
                      F.posexplode(F.try_variant_get(F.col("__v"), "$.records", "array<variant>"))
                      .alias("position", "r"))
    r = F.col("r")
    key_text = J.get(r, "$.key", "string")
    value_json = F.to_json(F.try_variant_get(r, "$.value", "variant"))
    binary = F.col("format") == "binary"
    key = F.when(binary, F.try_to_binary(key_text, F.lit("base64")).cast("string")).otherwise(key_text)
    value = (F.when(binary, F.try_to_binary(J.get(r, "$.value", "string"), F.lit("base64")).cast("string"))
             .when(F.col("format") == "avro", untag_avro_unions(value_json))
             .otherwise(value_json))
    return items.select("request_id", F.col("position").cast("int"), "format",
                        J.get(r, "$.partition", "int").alias("partition"),
                        key.alias("key"), value.alias("value_text"))
