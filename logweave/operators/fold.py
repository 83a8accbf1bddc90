"""User-defined, order-dependent folds per key.

Built-in aggregates cover sums, counts, extremes and "last value"; use them
when they fit.  :func:`fold_by_key` is for logic they cannot express: a
Python ``step(state, row) -> state`` applied to each key's rows in order.

Rows are hash-partitioned by key and sorted by (key, order) inside each
partition; a ``mapInPandas`` function then walks the Arrow batches in
order, carrying the accumulator across batch boundaries.  A key's history is
streamed, never collected: memory stays at one batch however many rows a key
has.  The fold itself is sequential per key, as an order-dependent fold must be.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType


def fold_by_key(df: DataFrame, key: str, order: Sequence[Column | str],
                init: Callable[[], Any], step: Callable[[Any, Any], Any],
                finish: Callable[[Any, Any], dict], schema: StructType | str,
                emit_each: bool = False) -> DataFrame:
    """Fold each key's rows in ``order``.

    ``init()`` gives a fresh state, ``step(state, row)`` returns the next state
    (``row`` is a named tuple of the input columns) and ``finish(key, state)``
    turns a state into an output row (a dict).  With ``emit_each`` one output
    row follows every input row; otherwise one row per key.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = object()
        state = None
        started = False
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                k = getattr(row, key)
                if not started or k != current:
                    if started and not emit_each:
                        out.append(finish(current, state))
                    current, state, started = k, init(), True
                state = step(state, row)
                if emit_each:
                    out.append(finish(current, state))
            if out:
                yield pd.DataFrame(out)
        if started and not emit_each:
            yield pd.DataFrame([finish(current, state)])

    arranged = df.repartition(key).sortWithinPartitions(key, *order)
    return arranged.mapInPandas(run, schema)
