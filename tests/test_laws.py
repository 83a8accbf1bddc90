"""Laws the jobs must keep: changelogs end at their snapshots, splits are
complete and repeatable, published records parse back, envelopes are exact."""

from __future__ import annotations

import json

from pyspark.sql import Window
from pyspark.sql import functions as F

from logweave.plans import choices, reviews, transactions, words


def _last_per(df, keys, order):
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("__r", F.row_number().over(w)).where("__r = 1").drop("__r")


def test_published_balances_parse_back_and_partition_by_key(spark, small):
    published = transactions.publish_balances(spark, small).collect()
    balances = {r.key: r for r in transactions.account_balances(spark, small).collect()}
    assert len(published) == len(balances)
    for rec in published:
        value = json.loads(rec.value)
        expected = balances[rec.key]
        assert (value["count"], value["balance"]) == (expected["count"], expected.balance)
        assert value["time"].endswith("Z") and ".000Z" not in value["time"]
        assert 0 <= rec.partition <= 2
    keyed = spark.createDataFrame([(r.key, r.partition) for r in published], "key string, partition int")
    mismatched = keyed.where(F.pmod(F.xxhash64("key"), F.lit(3)) != F.col("partition")).count()
    assert mismatched == 0


def test_running_statistics_end_at_the_all_time_statistics(spark, small):
    running = reviews.course_stats_running(spark, small)
    last = _last_per(running.join(spark.read.parquet(f"{small}/review_feed.parquet")
                                  .select("log_partition", "log_offset", "ingest_ts").distinct(),
                                  ["log_partition", "log_offset"]),
                     ["course_id"], ["ingest_ts", "log_partition", "log_offset"])
    snapshot = reviews.course_stats_all_time(spark, small)
    cols = snapshot.columns
    assert sorted(map(tuple, last.select(*cols).collect())) == sorted(map(tuple, snapshot.collect()))


def test_balance_changelog_ends_at_the_balances(spark, small):
    log = transactions.balance_changelog(spark, small)
    last = _last_per(log, ["key"], ["log_offset", "log_partition"]).select("key", "count", "balance", "time")
    assert sorted(map(tuple, last.collect())) == sorted(map(tuple, transactions.account_balances(spark, small).collect()))


def test_colour_changelog_ends_at_the_counts(spark, small):
    log = choices.colour_count_changelog(spark, small)
    last = _last_per(log, ["colour"], ["seq"]).select("colour", "users")
    counts = choices.colour_counts_latest(spark, small)
    assert sorted(map(tuple, last.collect())) == sorted(map(tuple, counts.collect()))
    assert sum(r.users for r in counts.collect()) == choices.parse_colour_choices(spark, small) \
        .select("user").distinct().count()


def test_word_changelog_ends_at_the_totals(spark, small):
    log = words.word_count_changelog(spark, small)
    last = _last_per(log, ["word"], ["log_offset", "position"]).select("word", F.col("count").alias("occurrences"))
    assert sorted(map(tuple, last.collect())) == sorted(map(tuple, words.word_count_totals(spark, small).collect()))


def test_split_is_complete_repeatable_and_near_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    split = reviews.split_reviews(spark, folder)
    feed = spark.read.parquet(f"{folder}/review_feed.parquet").select("log_partition", "log_offset").distinct()
    assert split.count() == feed.count()
    per_id = split.groupBy("review_id").agg(F.countDistinct("route").alias("routes"))
    assert per_id.where("routes > 1").count() == 0
    shares = reviews.fraud_share_by_course(spark, folder)
    totals = shares.agg(F.sum("valid_records"), F.sum("fraud_records")).first()
    assert totals[0] + totals[1] == feed.count()
    assert 0.03 < totals[1] / (totals[0] + totals[1]) < 0.07


def test_wrapped_lines_parse_to_the_exact_envelope(spark, small):
    wrapped = words.wrap_json_envelope(spark, small).collect()
    lines = {r.log_offset: r.value for r in spark.read.parquet(f"{small}/text_lines.parquet").collect()}
    for r in wrapped:
        assert json.loads(r.json) == {"schema": {"type": "string", "optional": False},
                                      "payload": lines[r.log_offset]}


def test_split_report_counts_match_the_written_records(spark, small, scratch):
    from logweave.sources.tables import log_records, read_table
    report = reviews.write_split(spark, log_records(read_table(spark, small, "review_feed")), scratch)
    written = spark.read.parquet(f"{scratch}/records").groupBy("route").count().collect()
    assert report == {r.route: r["count"] for r in written}
    stored = {r.route: r.records for r in spark.read.parquet(f"{scratch}/route_counts").collect()}
    assert stored == report
