"""JSON access built on Spark's variant type.

A JSON text is parsed once into a variant; fields are then read with typed
``try_variant_get`` calls.  Unreadable text gives a null variant instead of
failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


#: Follows the text when it is parsed, to find text after the first value.
_END = "end of text"
_SPACES = " \t\n\r"


def parse(text: Column) -> Column:
    """Variant of a JSON text, null when the text is not exactly one valid JSON value.

    Spark's parser stops after the first value and ignores what follows.  As
    the first of two elements of an array, a value with anything after it
    does not parse, or the second element is another.
    """
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    return F.when(F.try_variant_get(both, "$[1]", "string") == _END, F.try_variant_get(both, "$[0]", "variant"))


def _begins(text: Column, bracket: str) -> Column:
    return F.ltrim(text, F.lit(_SPACES)).startswith(bracket)


def is_object(text: Column, parsed: Column) -> Column:
    """The text parsed and is a JSON object."""
    return parsed.isNotNull() & _begins(text, "{")


def is_array(text: Column, parsed: Column) -> Column:
    """The text parsed and is a JSON array."""
    return parsed.isNotNull() & _begins(text, "[")


def get(parsed: Column, path: str, dtype: str) -> Column:
    """Typed field at ``path`` (``$.a.b``); null when absent or of another type."""
    return F.try_variant_get(parsed, path, dtype)


def integral(parsed: Column, path: str) -> Column:
    """An integer, or integer text, at ``path`` as a long; otherwise null."""
    text = F.try_variant_get(parsed, path, "string")
    return F.when(F.trim(text).rlike(r"^-?[0-9]+$"), F.trim(text).try_cast("long"))


def present(parsed: Column, path: str) -> Column:
    """The path exists (a JSON null counts as present)."""
    return F.try_variant_get(parsed, path, "variant").isNotNull()


def json_type(value: Column) -> Column:
    """Upper-case variant type name: OBJECT, ARRAY, STRING, BIGINT, DOUBLE, ..."""
    return F.when(value.isNull(), F.lit(None)).otherwise(
        F.regexp_extract(F.schema_of_variant(value), r"^([A-Z]+)", 1))
