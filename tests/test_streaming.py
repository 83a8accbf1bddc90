"""Streaming jobs equal their batch forms across many small batches and a restart."""

from __future__ import annotations

from datetime import timezone

import pytest
from pyspark.sql import functions as F

from logweave.operators.stateful import transform_by_key
from logweave.plans import choices, profiles, reviews, transactions, words
from logweave.sources.tables import read_table
from logweave.streaming import jobs as streams
from logweave.streaming import tables as kept

FILES = 4


def _position(order):
    first = F.col(order[0])
    return F.unix_micros(first) if order[0] == "ingest_ts" else first


def _bounds(spark, folder, tables):
    """Common order-value range of the tables, so every file slice covers the
    same stretch of the log in each table."""
    lo, hi = None, None
    for table, order in tables.items():
        row = read_table(spark, folder, table).agg(F.min(_position(order)), F.max(_position(order))).first()
        lo = row[0] if lo is None else min(lo, row[0])
        hi = row[1] if hi is None else max(hi, row[1])
    return lo, hi


def _land(spark, source_folder, target_folder, table, order, bounds, first, last):
    """Copy slices ``first..last-1`` of ``table`` (FILES equal ranges of its
    order value, each written in order as one file) into target."""
    lo, hi = bounds
    width = (hi - lo) // FILES + 1
    df = read_table(spark, source_folder, table)
    for part in range(first, last):
        chunk = df.where(F.floor((_position(order) - lo) / width) == part)
        chunk.orderBy(*order).coalesce(1).write.mode("append").parquet(f"{target_folder}/{table}.parquet")


LOG_ORDER = ["ingest_ts", "log_partition", "log_offset"]

CASES = {
    "word_count": (streams.word_count_stream, words.word_count_totals, {"text_lines": ["log_offset"]}),
    "balances": (streams.balance_table_exactly_once, transactions.account_balances, {"txn_log": LOG_ORDER}),
    "course_stats": (streams.course_stats_stream, reviews.course_stats_all_time, {"review_feed": LOG_ORDER}),
    "review_split": (streams.review_split_stream, reviews.split_reviews, {"review_feed": LOG_ORDER}),
    "dedup": (streams.dedup_recent_reviews_stream, reviews.dedup_recent_reviews, {"review_feed": LOG_ORDER}),
    "profiles": (streams.latest_profiles_stream, profiles.latest_profiles, {"profile_changes": ["seq"]}),
    "colours": (streams.colour_counts_stream, choices.colour_counts_latest, {"choice_lines": LOG_ORDER}),
    "hopping": (kept.course_stats_hopping_stream, reviews.course_stats_hopping_windows,
                {"review_feed": LOG_ORDER}),
    "review_pipeline": (streams.review_pipeline_stream, reviews.review_analytics_run,
                        {"review_feed": LOG_ORDER}),
    "as_of": (kept.enrich_purchases_as_of_stream, profiles.enrich_purchases_as_of,
              {"profile_changes": ["seq"], "purchases": ["seq"]}),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_stream_survives_restart_and_equals_batch(spark, small, scratch, case):
    stream_job, batch_job, tables = CASES[case]
    source, work = f"{scratch}/source", f"{scratch}/work"
    bounds = _bounds(spark, small, tables)
    for table, order in tables.items():
        _land(spark, small, source, table, order, bounds, 0, FILES // 2)
    stream_job(spark, source, work=work, files_per_trigger=1)
    for table, order in tables.items():
        _land(spark, small, source, table, order, bounds, FILES // 2, FILES)
    streamed = stream_job(spark, source, work=work, files_per_trigger=1)
    expected = batch_job(spark, small)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, expected.select(*streamed.columns).collect()))


@pytest.mark.parametrize("case", ["as_of", "balances", "colours", "course_stats", "dedup", "hopping", "profiles", "review_pipeline",
                                  "review_split"])
def test_files_may_land_newest_first(spark, small, scratch, case):
    stream_job, batch_job, tables = CASES[case]
    source, work = f"{scratch}/source", f"{scratch}/work"
    bounds = _bounds(spark, small, tables)
    for part in reversed(range(FILES)):
        for table, order in tables.items():
            _land(spark, small, source, table, order, bounds, part, part + 1)
        if part in (2, 0):
            streamed = stream_job(spark, source, work=work, files_per_trigger=1)
    expected = batch_job(spark, small)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, expected.select(*streamed.columns).collect()))


def test_trailing_statistics_equal_batch_at_the_newest_log_time(spark, small):
    newest = reviews.dedup_recent_reviews(spark, small).agg(F.max("ingest_ts")).first()[0].astimezone(timezone.utc)
    streamed = streams.course_stats_trailing_stream(spark, small)
    expected = reviews.course_stats_trailing_exact(spark, small, as_of=newest)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, expected.collect()))


def test_late_reviews_are_admitted_and_retracted(spark, small, scratch):
    tables = {"review_feed": LOG_ORDER}
    source, work, bounds = f"{scratch}/source", f"{scratch}/work", _bounds(spark, small, tables)
    for part in reversed(range(FILES)):
        _land(spark, small, source, "review_feed", LOG_ORDER, bounds, part, part + 1)
        if part in (2, 0):
            streamed = streams.transform_reviews_by_key(spark, source, work=work, files_per_trigger=1)
    newest = reviews.dedup_recent_reviews(spark, small).agg(F.max("ingest_ts")).first()[0].astimezone(timezone.utc)
    expected = reviews.expire_and_retract_reviews(spark, small, as_of=newest)
    rows = sorted(map(tuple, streamed.collect()))
    assert rows == sorted(map(tuple, expected.collect())) and {row[1] for row in rows} == {"admit", "retract"}


def test_late_purchases_are_kept(spark, small, scratch):
    tables = {"profile_changes": ["seq"], "purchases": ["seq"]}
    source, work, bounds = f"{scratch}/source", f"{scratch}/work", _bounds(spark, small, tables)
    for part in reversed(range(FILES)):
        for table, order in tables.items():
            _land(spark, small, source, table, order, bounds, part, part + 1)
        enriched = kept.enrich_purchases_as_of_stream(spark, source, work=work)
    assert enriched.count() == read_table(spark, small, "purchases").select("seq").distinct().count()


def test_timers_fire_after_a_restart_and_late_reviews_count(spark, small, scratch):
    source, work, bounds = f"{scratch}/source", f"{scratch}/work", _bounds(spark, small, {"review_feed": LOG_ORDER})
    seen = []
    for part in (0, 2, 1, 3):  # the third to land is late
        _land(spark, small, source, "review_feed", LOG_ORDER, bounds, part, part + 1)
        events = streams.review_admissions_by_timer(spark, source, work=work, files_per_trigger=1)
        seen.append(set(map(tuple, events.collect())))
        assert events.count() == len(seen[-1])
    first_ids = {row[0] for row in seen[0]}
    taken_back = {row[0] for row in seen[1] - seen[0] if row[1] == "retract"}
    assert taken_back & first_ids  # by a timer set before the restart
    newest = reviews.dedup_recent_reviews(spark, small).agg(F.max("ingest_ts")).first()[0].astimezone(timezone.utc)
    expected = reviews.expire_and_retract_reviews(spark, small, as_of=newest)
    ids = {(row.review_id, row.kind) for row in expected.collect()}
    assert {row[:2] for row in seen[-1]} == ids


def test_keyed_functions_run_in_groups_of_keys(spark, scratch):
    """Spark is called per group, however many keys there are; each key keeps its own state and timer."""

    def total_then_close(key, rows, state):
        if state.timed_out:
            yield *key, "closed", state.value
        else:
            state.value = (state.value or 0) + sum(row["amount"] for row in rows)
            state.timer = 5_000 if key[0] is None or key[0] % 2 else None
            yield *key, "total", state.value

    keys, big = 3_000, 2**60 + 1
    source = spark.range(keys).selectExpr("id AS k", "id AS amount").union(spark.sql(f"SELECT NULL, {big}L"))
    seen = []
    for second in (1, 10):
        source.write.mode("append").parquet(f"{scratch}/source")
        stream = spark.readStream.schema("k long, amount long").parquet(f"{scratch}/source")
        out = transform_by_key(stream, ["k"], total_then_close, "k long, kind string, total long",
                               now=F.timestamp_seconds(F.lit(second)), groups=16)
        query = out.writeStream.option("checkpointLocation", f"{scratch}/checkpoint").trigger(
            availableNow=True).start(f"{scratch}/out")
        query.awaitTermination()
        assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 16
        seen.append(set(map(tuple, spark.read.parquet(f"{scratch}/out").collect())))
    first = {(k, "total", k) for k in range(keys)} | {(None, "total", big)}
    second = {(k, "total", 2 * k) for k in range(keys)} | {(None, "total", 2 * big)}
    closed = {(k, "closed", 2 * k) for k in range(1, keys, 2)} | {(None, "closed", 2 * big)}
    assert seen == [first, first | second | closed]
