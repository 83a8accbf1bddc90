"""Operators that return whole documents leave all their columns alone, whatever these are called."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame

USED = ("doc_id", "text", "lang", "source")


def keeps_columns(*added: str) -> Callable:
    """For functions of documents that work on the columns ``USED`` and return the rows with ``added`` columns.

    Other columns go by neutral names inside, so they can't clash with the
    function's own.  Columns called like ``added`` ones are replaced.
    """
    def wrap(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(operator)
        def apply(docs: DataFrame, *args, **options) -> DataFrame:
            docs = docs.drop(*added)
            inside = {c: f"__column_{i}" for i, c in enumerate(docs.columns) if c not in USED}
            out = operator(docs.withColumnsRenamed(inside), *args, **options)
            return out.withColumnsRenamed({new: old for old, new in inside.items()})
        return apply
    return wrap
