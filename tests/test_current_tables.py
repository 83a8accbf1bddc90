"""Tables kept from streams: the same in any landing order, after restarts and when input comes twice."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

import duckdb
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from logweave.functions import jsonpaths as J
from logweave.operators.deliveries import add_positions, undelivered
from logweave.operators.latest_table import LatestTable
from logweave.plans import posts
from logweave.plans.sql import reference_sql
from logweave.sources.tables import read_table
from logweave.streaming import tables

ROWS = "k int, t int, v string"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _table(spark, scratch, **options):
    return LatestTable(spark, f"{scratch}/t", ["k"], ["t"], **options)


# -- the keyed table ----------------------------------------------------------

def test_older_rows_never_replace_newer_ones(spark, scratch):
    table = _table(spark, scratch)
    for rows in ([(1, 5, "new"), (2, 1, "a")], [(1, 3, "old"), (2, 2, "b"), (2, 1, "c")], [(1, 5, "new")]):
        table.merge(spark.createDataFrame(rows, ROWS))
    assert _rows(table.read()) == [(1, 5, "new"), (2, 2, "b")]


def test_clearing_up_changes_no_row_and_leaves_foreign_folders(spark, scratch):
    other = _table(spark, scratch)
    other.merge(spark.createDataFrame([(0, 0, "zero")], ROWS))
    table = _table(spark, scratch)
    for i in range(1, 14):
        table.merge(spark.createDataFrame([(i % 5, i, f"v{i}")], ROWS))
    expected = {i % 5: (i % 5, i, f"v{i}") for i in range(1, 14)}
    assert len(table.current()) < 8 and _rows(table.read()) == sorted(expected.values())
    kept = {v.path for v in other.committed()} & other._written
    removed = table.clear()
    assert removed and not kept & set(removed)
    assert _rows(table.read()) == sorted(expected.values())
    table.compact()
    table.clear()
    assert len(table.current()) == 1 and _rows(_table(spark, scratch).read()) == sorted(expected.values())


def test_deletions_by_order_and_for_good(spark, scratch):
    gone = "k int, t int, v string, gone boolean"
    by_order = LatestTable(spark, f"{scratch}/a", ["k"], ["t"], deleted="gone")
    for_good = LatestTable(spark, f"{scratch}/b", ["k"], ["gone", "t"], deleted="gone")
    for table in (by_order, for_good):
        table.merge(spark.createDataFrame([(1, 2, None, True), (2, 9, None, True)], gone))
        table.merge(spark.createDataFrame([(1, 3, "later", False), (2, 1, "earlier", False)], gone))
    assert _rows(by_order.read().select("k", "v")) == [(1, "later")]
    assert _rows(for_good.read()) == []


def test_empty_table_can_be_read(spark, scratch):
    table = _table(spark, scratch)
    table.create(spark.createDataFrame([], ROWS).schema)
    assert table.read().count() == 0 and table.read().columns == ["k", "t", "v"]


# -- what was delivered ---------------------------------------------------------

def test_ranges_hold_exactly_what_was_delivered(spark):
    schema = "log_partition int, log_offset long"
    seen, ranges = set(), None
    for step in range(4):
        places = {(p, (o * 7 + step * 31) % 97 + (o % 3) * 65_500) for p in (0, 1) for o in range(12 + step)}
        batch = spark.createDataFrame(sorted(places) + sorted(places)[:5], schema)
        assert set(_rows(undelivered(batch, ranges))) == places - seen
        seen |= places
        ranges = spark.createDataFrame(add_positions(ranges, batch).collect(), "log_partition int, first_offset long, last_offset long")
        assert {(r[0], o) for r in ranges.collect() for o in range(r[1], r[2] + 1)} == seen
    full = spark.range(200_000).select(F.lit(0).alias("log_partition"), F.col("id").alias("log_offset"))
    assert _rows(add_positions(None, full)) == [(0, 0, 199_999)]


# -- jobs -------------------------------------------------------------------------

JOBS = {
    "current_reviews_table": (tables.current_reviews_table, "review_feed", "ingest_ts"),
    "post_index_stream": (tables.post_index_stream, "post_feed", "ingest_ts"),
    "review_backfill_run": (tables.review_backfill_run, "review_pages", "fetched_at"),
    "account_daily_statements": (tables.account_daily_statements, "txn_log", "ingest_ts"),
    "profile_history_table": (tables.profile_history_table, "profile_changes", "seq"),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_any_landing_order_restart_and_repeated_files(spark, small, scratch, name):
    job, table, time = JOBS[name]
    source, work = f"{scratch}/source", f"{scratch}/work"
    rows = read_table(spark, small, table)
    slices = rows.select("*", F.ntile(4).over(Window.orderBy(time)).alias("part")).persist()
    for part in (4, 2, 3, 2, 1):
        slices.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(f"{source}/{table}.parquet")
        if part in (3, 1):
            result = job(spark, source, work=work, files_per_trigger=1)
    slices.unpersist()
    expected = job(spark, small)
    assert _rows(result) == _rows(expected) and result.count() > 0


def test_split_counts_add_up_across_restarts_and_redeliveries(spark, small, scratch):
    source, work = f"{scratch}/source", f"{scratch}/work"
    feed = read_table(spark, small, "review_feed").persist()
    for part in (1, 0, 1, 2):
        feed.where(F.col("log_offset") % 3 == part).coalesce(1).write.mode("append").parquet(f"{source}/review_feed.parquet")
        if part != 0:
            counts = tables.review_split_counts(spark, source, work=work, files_per_trigger=1)
    feed.unpersist()  # other tests look at how this table is scanned
    rows = counts.collect()
    assert len({r.batch_id for r in rows}) == len(rows) == 3  # the repeated file brought nothing new
    assert all(r.valid_records + r.fraud_records > 0 for r in rows)
    folder = f"{small}/review_feed.parquet"
    route = "('0x' || substr(md5(CAST(review_id AS VARCHAR)), 1, 8))::UBIGINT % 100 >= 5"
    valid, fraud = duckdb.sql(f"SELECT count(*) FILTER ({route}), count(*) FILTER (NOT {route}) FROM "
                              f"(SELECT DISTINCT review_id, log_partition, log_offset FROM '{folder}')").fetchall()[0]
    assert (sum(r.valid_records for r in rows), sum(r.fraud_records for r in rows)) == (valid, fraud)


def test_batch_tried_again_counts_once(spark, small, scratch, monkeypatch):
    """The first attempt stops after its counts are written."""
    work = f"{scratch}/work"

    def stop(*_):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patched:
        patched.setattr(tables, "add_positions", stop)
        with pytest.raises(Exception, match="stopped for the test"):
            tables.review_split_counts(spark, small, work=work)
    again = tables.review_split_counts(spark, small, work=work)
    assert _rows(again) == _rows(tables.review_split_counts(spark, small)) and again.count() == 1


# Posts and reviews made up for the tests.

def _posts(spark, folder, records):
    start = datetime(2024, 1, 1, tzinfo=timezone.utc)
    rows = [(0, i, start + timedelta(seconds=i), value if isinstance(value, str) else json.dumps(value)) for i, value in records]
    spark.createDataFrame(rows, "log_partition int, log_offset long, ingest_ts timestamp, value string") \
         .coalesce(1).write.mode("append").parquet(f"{folder}/post_feed.parquet")


def test_deleted_posts_stay_out_and_bad_records_are_set_aside(spark, scratch):
    source, work = f"{scratch}/source", f"{scratch}/work"
    old, new, again = ({"id": 7, "id_str": "7", "text": t} for t in ("old", "new", "again"))
    _posts(spark, source, [(1, {"StatusId": 7, "UserId": 1}), (5, {"id": 8, "id_str": "8", "text": "newer"}), (6, '{"id_str": "9"} x')])
    tables.post_index_stream(spark, source, work=work)
    _posts(spark, source, [(0, old), (2, new), (9, again), (4, {"id": 8, "id_str": "8", "text": "older"}), (8, {"id": 3})])
    index = tables.post_index_stream(spark, source, work=work)
    assert [(d, json.loads(s)["text"]) for d, s in _rows(index)] == [("8", "newer")]
    set_aside = LatestTable(spark, f"{work}/quarantine", ["log_partition", "log_offset"], ["ingest_ts"]).read()
    assert _rows(set_aside.select("log_offset", "reason")) == [(6, "malformed_json"), (8, "missing_id_str")]


def test_index_loaded_from_parts_in_any_order(spark, scratch):
    a, b, target = f"{scratch}/a", f"{scratch}/b", f"{scratch}/index"
    _posts(spark, a, [(0, {"id": 1, "id_str": "1", "text": "old"})])
    _posts(spark, b, [(1, {"id": 1, "id_str": "1", "text": "new"})])
    for folder in (a, b, a):
        index = posts.build_post_index(spark, folder, target)
    assert [json.loads(r.source)["text"] for r in index.collect()] == ["new"]


def test_empty_feed_indexes_nothing(spark, scratch):
    _posts(spark, scratch, [(0, "{}")])
    assert posts.count_indexed_posts(spark, scratch).collect()[0][0] == 0


def test_better_version_takes_back_the_earlier_one(spark, scratch):
    source, work = f"{scratch}/source", f"{scratch}/work"

    def land(course, hour, results):
        body = json.dumps({"results": results}) if isinstance(results, list) else results
        spark.createDataFrame([(course, 1, datetime(2024, 2, 1, hour, tzinfo=timezone.utc), body)],
                              "course_id long, page int, fetched_at timestamp, body string") \
             .coalesce(1).write.mode("append").parquet(f"{source}/review_pages.parquet")

    land(1, 1, [{"id": 1, "rating": 5, "created": "2024-02-01T00:00:00"}, {"id": "x", "rating": 1}, {"id": 3, "rating": "good"}])
    first = tables.review_backfill_run(spark, source, work=work)
    assert _rows(first.select("scope", "course_id", "sum_rating")) == [("all_time", 1, 5.0), ("recent", 1, 5.0)]
    land(2, 2, [{"id": 1, "rating": 2.5, "created": "2023-02-01T00:00:00Z"}])
    land(3, 3, "{")
    second = tables.review_backfill_run(spark, source, work=work)
    assert _rows(second.select("scope", "course_id", "sum_rating", "count_two_stars")) == [("all_time", 2, 2.5, 1)]
    reasons = spark.read.parquet(*[v.path for v in LatestTable(spark, f"{work}/quarantine", ["pos"], ["pos"]).current()])
    assert sorted(r.reason for r in reasons.collect()) == ["no_integer_id", "no_numeric_rating", "unreadable_json"]


@pytest.mark.parametrize("text, is_object", [
    ('{"a": 1}', True), ('\n\t {"a": 1}\r\n', True), ('{"a": 1} x', False), ('{"a": 1}{"b": 2}', False),
    ('{"a": 1}, {"b": 2}', False), ('{"a": 1}] x', False), ("[1]", False), ("{", False), ("", False), (None, False)])
def test_only_a_whole_json_object_is_one(spark, text, is_object):
    row = spark.createDataFrame([(text,)], "t string").select(F.coalesce(J.is_object(F.col("t"), J.parse(F.col("t"))), F.lit(False)))
    assert row.first()[0] is is_object
