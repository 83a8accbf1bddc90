"""User logic with keyed state and timers over a stream.

:func:`transform_by_key` runs a Python function per key.  Keys are dealt over
a fixed number of groups, and Spark's ``applyInPandasWithState`` is called per
group, not per key: it hands over the group's new rows and the states of its
keys, stores the states with the batch, and replays both after a failure.

Timers need a clock.  Were it the time in the rows, Spark would drop every row
that comes after the clock has passed it.  Here the clock is the time of
processing, or one time that a replay names for all its rows, so a row counts
however late it lands.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import StructType

from ..functions.times import MICROS_PER_DAY

GROUPS = 1024


class KeyState:
    """What is kept for one key between calls, and the clock of this call.

    ``value`` is any value that pickles; None keeps nothing.  ``timer`` is the
    time in milliseconds at which to call again; None, as each call finds it, sets none.
    """

    __slots__ = ("value", "timer", "clock", "timed_out")

    def __init__(self, value: Any, clock: int, timed_out: bool):
        self.value, self.timer, self.clock, self.timed_out = value, None, clock, timed_out


def transform_by_key(stream: DataFrame, key: list[str], processor: Callable, output_schema: str,
                     now: Column | None = None, merge: Callable | None = None,
                     groups: int = GROUPS) -> DataFrame:
    """Run ``processor(key, rows, state)`` per key, with any number of rows out.

    ``key`` is a tuple, ``rows`` the key's new rows as a list of dicts, and
    ``state`` its :class:`KeyState`; the processor yields tuples in the order of
    ``output_schema``.  It may set ``state.timer`` to a time after
    ``state.clock``.  Once the clock has reached it, the processor is called
    again, without rows and with ``state.timed_out``.

    ``merge(row, row)`` may put two rows of a key into one that stands for both,
    so that a key with very many rows in a batch takes the memory of one.

    ``now`` is the clock, by default the time of each micro-batch.  A replay
    gives a constant, which must not go back from one run to the next.  The
    clock moves when rows land.

    A batch writes the states of each group it touches, so ``groups`` should be
    several times the number of state partitions.  It can't change once a
    checkpoint has been started.
    """
    clock = F.current_timestamp() if now is None else now
    grouped = stream.select(F.pmod(F.xxhash64(*key), F.lit(groups)).alias("group"),
                            F.struct(*stream.columns).alias("row"), clock.alias("clock"))
    return grouped.withWatermark("clock", "1 millisecond").groupBy("group").applyInPandasWithState(
        _per_key(key, processor, StructType.fromDDL(output_schema).names, merge),
        output_schema, "states binary", "append", GroupStateTimeout.EventTimeTimeout)


def _per_key(key: list[str], processor: Callable, columns: list[str], merge: Callable | None) -> Callable:
    """The function for a group of keys that calls ``processor`` for each key
    with new rows and for each whose timer is due."""

    def arrivals(batches) -> dict[tuple, list[dict]]:
        arrived = {}
        for batch in batches:
            for row in batch["row"]:
                rows = arrived.setdefault(tuple([row[name] for name in key]), [])
                if merge and rows:
                    rows[0] = merge(rows[0], row)
                else:
                    rows.append(row)
        return arrived

    def process(_, batches, group):
        clock = group.getCurrentWatermarkMs()
        values, timers = pickle.loads(group.get[0]) if group.exists else ({}, {})
        out = []

        def call(one: tuple, rows: list[dict], timed_out: bool) -> None:
            state = KeyState(values.get(one), clock, timed_out)
            timers.pop(one, None)
            out.extend(processor(one, rows, state))
            if state.value is None:
                values.pop(one, None)
            else:
                values[one] = state.value
            if state.timer is not None:
                if state.timer <= clock:
                    raise ValueError(f"timer {state.timer} is not after the clock, {clock}")
                timers[one] = state.timer

        if not group.hasTimedOut:
            for one, rows in arrivals(batches).items():
                call(one, rows, False)
        for one in [one for one, timer in timers.items() if timer <= clock]:
            call(one, [], True)
        group.update((pickle.dumps((values, timers), pickle.HIGHEST_PROTOCOL),))
        if timers:
            group.setTimeoutTimestamp(min(timers.values()) - 1)  # Spark calls after this time, not at it
        yield pd.DataFrame(out, columns=columns, dtype=object)  # objects: whole numbers stay exact beside nulls

    return process


# -- reviews that count for a time -------------------------------------------

ADMISSIONS = "review_id long, kind string, course_id long, rating string, created_micros long"


def first_in_log(row: dict, other: dict) -> dict:
    """The row that comes first by ``ingest_micros`` and log position, nulls last."""
    return min(row, other, key=lambda r: [(r[name] is None, r[name]) for name in (
        "ingest_micros", "log_partition", "log_offset")])


def admit_then_retract(days: int) -> Callable:
    """Per review id: an 'admit' row for the first copy, and once it is over
    ``days`` old a 'retract' row with the rating negated.

    Rows of a batch are to be merged by :func:`first_in_log`.  Ids stay in the
    state after the retraction, so that a copy which lands late isn't admitted again.
    """

    def process(key, rows, state):
        if state.value is None:
            state.value = rows[0]["course_id"], rows[0]["rating"], rows[0]["created_micros"]
            course_id, rating, created = state.value
            yield *key, "admit", course_id, rating, created
        if state.value:
            course_id, rating, created = state.value
            due = (created + days * MICROS_PER_DAY) // 1000
            if due > state.clock:
                state.timer = due
            else:
                yield *key, "retract", course_id, f"-{rating}", created
                state.value = ()  # taken back

    return process
