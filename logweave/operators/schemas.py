"""Schema'd JSON payloads: validation, defaults, evolution and encoding.

Writer schemas are Avro record schemas (JSON).  A payload is valid under a
schema when it is a JSON object, every field without a default is present
and non-null, and every present value has its declared type:

* ``int``/``long``: an integral number; ``float``/``double``: any number;
* ``boolean``, ``string``; ``enum``: one of its symbols;
* ``array``: every element valid under ``items``;
* a union: valid under any member (``null`` admits a JSON null);
* a nested ``record``: an object valid under its own fields.

Unknown fields are ignored.  A default fills an absent field only; an
explicit null is checked like any value.  Checks run on Spark's variant type,
so a payload is parsed once and every check stays inside the JVM.

The schema texts themselves form a small registry (one row per writer
version); they are read on the driver to build the column expressions.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import jsonpaths as J

INTEGRAL = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,0\))$"
NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,\d+\)|FLOAT|DOUBLE)$"

_SPARK_TYPES = {"int": "int", "long": "bigint", "float": "float", "double": "double",
                "boolean": "boolean", "string": "string", "bytes": "string"}


def load_registry(schema_versions: DataFrame) -> dict[int, dict]:
    """schema_id -> parsed Avro schema, from the registry table (a few rows)."""
    return {int(r["schema_id"]): json.loads(r["schema_text"])
            for r in schema_versions.select("schema_id", "schema_text").collect()}


def extend(schema: Mapping, *fields: Mapping) -> dict:
    """A copy of a record schema with extra fields appended."""
    out = dict(schema)
    out["fields"] = list(schema["fields"]) + list(fields)
    return out


def _type_name(value: Column) -> Column:
    return F.regexp_extract(F.schema_of_variant(value), r"^([A-Z]+(\(\d+,\d+\))?)", 1)


def matches(avro_type, value: Column) -> Column:
    """True when the (non-missing) variant ``value`` has the Avro type."""
    name = _type_name(value)
    if isinstance(avro_type, list):
        out = F.lit(False)
        for member in avro_type:
            out = out | matches(member, value)
        return out
    if isinstance(avro_type, str):
        t = avro_type
        if t == "null":
            return name == "VOID"
        if t in ("int", "long"):
            return name.rlike(INTEGRAL)
        if t in ("float", "double"):
            return name.rlike(NUMERIC)
        if t == "boolean":
            return name == "BOOLEAN"
        if t in ("string", "bytes"):
            return name == "STRING"
        raise ValueError(f"unsupported type {t!r}")
    kind = avro_type.get("type")
    if kind in ("int", "long", "float", "double", "boolean", "string", "bytes", "null"):
        return matches(kind, value)
    if kind == "enum":
        return (name == "STRING") & F.try_variant_get(value, "$", "string").isin(*avro_type["symbols"])
    if kind == "array":
        elems = F.try_variant_get(value, "$", "array<variant>")
        return (name == "ARRAY") & F.forall(elems, lambda e: matches(avro_type["items"], e))
    if kind == "record":
        return (name == "OBJECT") & (F.size(record_errors(avro_type, value, "")) == 0)
    raise ValueError(f"unsupported type {avro_type!r}")


def _field_checks(schema: Mapping, parsed: Column, prefix: str) -> list[tuple[str, Column]]:
    """(path, failed) for every field, nested record fields reported by path."""
    checks = []
    for field in schema["fields"]:
        name, ftype = field["name"], field["type"]
        path = f"{prefix}{name}"
        value = F.try_variant_get(parsed, f"$.{name}", "variant")
        absent = value.isNull()
        missing_required = absent & F.lit("default" not in field)
        if isinstance(ftype, Mapping) and ftype.get("type") == "record":
            is_obj = _type_name(value) == "OBJECT"
            checks.append((path, missing_required | (~absent & ~is_obj)))
            for sub_path, sub_failed in _field_checks(ftype, value, path + "."):
                checks.append((sub_path, ~absent & is_obj & sub_failed))
        else:
            checks.append((path, missing_required | (~absent & ~matches(ftype, value))))
    return checks


def record_errors(schema: Mapping, parsed: Column, prefix: str = "") -> Column:
    """Sorted paths of the fields that fail under ``schema`` (empty when valid)."""
    checks = _field_checks(schema, parsed, prefix)
    return F.array_sort(F.array_compact(F.array(
        *[F.when(failed, F.lit(path)) for path, failed in checks])))


def with_parsed(df: DataFrame, text: str = "payload", name: str = "__v") -> DataFrame:
    """Parse the JSON text once into a variant column that checks then share."""
    return df.withColumn(name, J.parse(F.col(text)))


def payload_errors(text: Column, parsed: Column, schema_id: Column,
                   registry: Mapping[int, Mapping]) -> Column:
    """['unreadable'] for a payload that is not a JSON object, ['unknown_schema']
    when its schema id is not registered, else the failing field paths.

    ``parsed`` is the payload already parsed (see :func:`with_parsed`)."""
    by_schema = F.lit(None).cast("array<string>")
    for sid, schema in registry.items():
        by_schema = F.when(schema_id == sid, record_errors(schema, parsed)).otherwise(by_schema)
    known = schema_id.isin(*registry.keys()) if registry else F.lit(False)
    return (F.when(~J.is_object(text, parsed), F.array(F.lit("unreadable")))
            .when(schema_id.isNull() | ~known, F.array(F.lit("unknown_schema")))
            .otherwise(by_schema))


def is_valid(text: Column, parsed: Column, schema: Mapping) -> Column:
    """The payload (text and its parsed variant) is a JSON object valid under ``schema``."""
    return J.is_object(text, parsed) & (F.size(record_errors(schema, parsed)) == 0)


def spark_type(avro_type) -> str:
    """Spark DDL type for an Avro type (unions of null and X map to X)."""
    if isinstance(avro_type, list):
        members = [m for m in avro_type if m != "null"]
        if len(members) == 1:
            return spark_type(members[0])
        return "string"
    if isinstance(avro_type, str):
        return _SPARK_TYPES[avro_type]
    kind = avro_type["type"]
    if kind == "enum":
        return "string"
    if kind == "array":
        return f"array<{spark_type(avro_type['items'])}>"
    if kind == "record":
        inner = ", ".join(f"{f['name']}: {spark_type(f['type'])}" for f in avro_type["fields"])
        return f"struct<{inner}>"
    if avro_type.get("logicalType") == "timestamp-millis":
        return "timestamp"
    return _SPARK_TYPES[kind]


def _default_literal(field: Mapping) -> Column:
    default = field.get("default")
    target = spark_type(field["type"])
    if isinstance(default, list):
        return F.array(*[F.lit(x) for x in default]).cast(target)
    return F.lit(default).cast(target)


def read_value(value: Column, avro_type) -> Column:
    """Typed value of a variant known to be valid under ``avro_type``.

    Unions of several non-null members read as text (a number as its
    decimal digits); ``timestamp-millis`` longs become timestamps.
    """
    if isinstance(avro_type, Mapping):
        kind = avro_type["type"]
        if kind == "record":
            return F.struct(*[read_field(value, f).alias(f["name"]) for f in avro_type["fields"]])
        if kind == "array":
            elems = F.try_variant_get(value, "$", "array<variant>")
            return F.transform(elems, lambda e: read_value(e, avro_type["items"]))
        if avro_type.get("logicalType") == "timestamp-millis":
            return F.timestamp_millis(F.try_variant_get(value, "$", "bigint"))
    return F.try_variant_get(value, "$", spark_type(avro_type))


def read_field(parsed: Column, field: Mapping, fill_default: bool = True) -> Column:
    """A field of a valid record; an absent field takes its default."""
    value = F.try_variant_get(parsed, f"$.{field['name']}", "variant")
    typed = read_value(value, field["type"])
    if fill_default and "default" in field:
        return F.when(value.isNull(), _default_literal(field)).otherwise(typed)
    return typed


def read_as(parsed: Column, writer: Mapping, reader: Mapping) -> list[Column]:
    """Columns of ``reader`` for parsed payloads written (and valid) under ``writer``.

    Fields the writer has are read from the payload; reader fields the writer
    lacks take the reader's default; writer fields the reader lacks are dropped.
    """
    writer_names = {f["name"] for f in writer["fields"]}
    cols = []
    for field in reader["fields"]:
        if field["name"] in writer_names:
            cols.append(read_field(parsed, field).alias(field["name"]))
        else:
            cols.append(_default_literal(field).alias(field["name"]))
    return cols


def encode(columns: list[str]) -> Column:
    """JSON payload of the given columns, nulls written as null."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})


def frame_payload(schema_id: Column, payload: Column) -> Column:
    """Bytes of a payload framed for a schema registry: a zero magic byte,
    the schema id as 4 big-endian bytes, then the payload's UTF-8 bytes."""
    return F.concat(F.unhex(F.lit("00")), F.unhex(F.lpad(F.hex(schema_id.cast("int")), 8, "0")),
                    F.encode(payload, "UTF-8"))


def unframe_payload(framed: Column) -> tuple[Column, Column]:
    """(schema id, payload text) of framed bytes; null id when the magic byte is not zero."""
    magic_ok = F.hex(F.substring(framed, 1, 1)) == "00"
    schema_id = F.when(magic_ok, F.conv(F.hex(F.substring(framed, 2, 4)), 16, 10).cast("long"))
    return schema_id, F.when(magic_ok, F.decode(F.substring(framed, 6, 1 << 30), "UTF-8"))
