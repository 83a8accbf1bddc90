"""JSON envelopes: records wrapped as ``{"schema": ..., "payload": ...}`` and back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..functions import jsonpaths as J


def string_schema(optional: bool = False) -> Column:
    return F.struct(F.lit("string").alias("type"), F.lit(optional).alias("optional"))


def wrap(value: Column, schema: Column | None = None) -> Column:
    """JSON text of the envelope holding ``value`` as its payload."""
    return F.to_json(F.struct((schema if schema is not None else string_schema()).alias("schema"),
                              value.alias("payload")),
                     {"ignoreNullFields": "false"})


def unwrap(text: Column) -> Column:
    """The payload of an envelope, or the value of a bare JSON payload, as text."""
    parsed = J.parse(text)
    enveloped = J.is_object(text, parsed) & J.present(parsed, "$.schema") & J.present(parsed, "$.payload")
    return F.when(enveloped, J.get(parsed, "$.payload", "string")) \
            .otherwise(J.get(parsed, "$", "string"))
