"""Repeatable hash routing.

A record's bucket is the first 8 hex digits of the MD5 of an id's decimal
text, read as an unsigned 32-bit number, modulo 100.  The rule is the same
in every engine that has MD5, so a split can be reproduced outside Spark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_percent(id_col: Column) -> Column:
    """0..99 bucket of ``id_col``; null ids give null."""
    prefix = F.substring(F.md5(id_col.cast("string")), 1, 8)
    return F.pmod(F.conv(prefix, 16, 10).cast("long"), F.lit(100))


def hash_route(id_col: Column, percent: int = 5,
               below: str = "fraud", rest: str = "valid") -> Column:
    """``below`` when the bucket is under ``percent``, else ``rest``.

    A null id (no bucket) takes the ``below`` route.
    """
    bucket = hash_percent(id_col)
    return F.when(bucket.isNull() | (bucket < percent), F.lit(below)).otherwise(F.lit(rest))
