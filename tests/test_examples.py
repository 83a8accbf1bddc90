"""Small hand-built cases with known answers, including odd rows."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from logweave.functions.text import word_tokens
from logweave.operators import changelog as CL
from logweave.operators import choices as C
from logweave.operators import reviews as R
from logweave.operators import transactions as T
from logweave.operators import words as W

UTC = timezone.utc
AS_OF = datetime(2024, 4, 15, 12, 0, tzinfo=UTC)


def ts(*args):
    return datetime(*args, tzinfo=UTC)


def utc(value):
    """A collected timestamp (naive, in the UTC session) as an aware instant."""
    return value if value is None or value.tzinfo else value.replace(tzinfo=UTC)


def test_word_tokens_follow_regex_split_rules(spark):
    cases = [(" a b!", ["", "a", "b"]), ("", [""]), ("!!", []), ("café x", ["caf", "x"]),
             ("RIVER river", ["river", "river"]), ("snake_case9 ok.", ["snake_case9", "ok"])]
    df = spark.createDataFrame([(c,) for c, _ in cases], "v string")
    got = [r[0] for r in df.select(word_tokens(F.col("v"))).collect()]
    assert got == [w for _, w in cases]


def test_running_word_count_equals_counting_line_by_line(spark):
    rng = random.Random(11)
    texts = ["", " - ; - ", "tab\tand  gaps,", *(rng.choice([" ", "/", "...", "\n"]).join(rng.choices(
        ["Oak", "oak", "elm", "7", "elm_tree"], k=rng.randint(1, 9))) for _ in range(25))]
    lines = spark.createDataFrame(list(enumerate(texts)), "log_offset long, value string")
    seen, expected = Counter(), []
    for offset, words in lines.select("log_offset", word_tokens(F.col("value"))).orderBy("log_offset").collect():
        for word in words:
            seen[word] += 1
            expected.append((offset, word, seen[word]))
    rows = W.running_word_count(lines, slice_rows=4).orderBy("log_offset", "position").collect()
    assert [(r.log_offset, r.word, r["count"]) for r in rows] == expected


def test_running_word_count_is_split_across_offset_slices(spark):
    # A slice of one offset forces every line into its own segment.
    lines = spark.createDataFrame([(i, "hot word hot") for i in range(50)], "log_offset long, value string")
    rows = W.running_word_count(lines, slice_rows=1).where("word = 'hot'").orderBy(
        "log_offset", "position").collect()
    assert [r["count"] for r in rows] == list(range(1, 101))


def _choices(spark, values):
    rows = [(0, i, ts(2024, 1, 1) + timedelta(seconds=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "log_partition int, log_offset long, ingest_ts timestamp, value string")


def test_choice_counts_and_changelog_equal_a_replay(spark):
    rng = random.Random(12)
    lines = [f"{rng.choice('pqrst')}{rng.choice([',', ', '])}{rng.choice(['red', 'green', 'blue', 'Blue', 'grey', ''])}"
             for _ in range(60)]
    kept = C.parse_choices(_choices(spark, [*lines, "", "p"]))
    order = [F.col("ingest_ts"), F.col("log_partition"), F.col("log_offset")]
    current, users, updates = {}, Counter(), []
    for row in kept.orderBy(*order).collect():
        if row.user in current:
            users[current[row.user]] -= 1
            updates.append((current[row.user], users[current[row.user]]))
        current[row.user] = row.colour
        users[row.colour] += 1
        updates.append((row.colour, users[row.colour]))
    assert len(updates) > 20
    assert {r.colour: r.users for r in C.count_latest_values(kept, order).collect()} == dict(users)
    slices = F.floor(F.unix_micros("ingest_ts") / F.lit(7_000_000)).cast("long")
    changelog = C.latest_value_changelog(kept, order, slices).orderBy("seq").collect()
    assert [(r.seq, r.colour, r.users) for r in changelog] == [(i + 1, *u) for i, u in enumerate(updates)]


def test_enrichment_equals_a_replay(spark):
    rng = random.Random(13)
    stored, as_of, changes, purchases = {}, {}, [], []
    for seq in range(80):
        user = rng.choice("abcdefgh")
        if rng.random() < 0.4:
            stored[user] = rng.choice([None, f"profile {seq}"])
            changes.append((seq, user, stored[user]))
        else:
            as_of[seq] = stored.get(user)
            purchases.append((seq, user, f"item {seq}"))
    changes = spark.createDataFrame(changes, "seq long, user_key string, value string")
    bought = spark.createDataFrame(purchases, "seq long, user_key string, purchase string")
    got = CL.enrich_as_of(bought, changes, "user_key", "seq", "value", 9).collect()
    assert {r.seq: r.profile for r in got} == as_of
    latest = CL.latest_by_key(changes, ["user_key"], [F.col("seq")]).select("user_key", F.col("value").alias("profile"))
    inner = CL.enrich(bought, latest, ["user_key"], "inner").collect()
    assert {(r.seq, r.profile) for r in inner} == {(s, stored[u]) for s, u, _ in purchases if stored.get(u)}
    compacted = CL.compact_changelog(changes, ["user_key"], [F.col("seq")])
    assert {r.user_key: r.value for r in compacted.collect()} == stored


def test_balance_changelog_keeps_latest_time(spark):
    def value(amount, sec):
        return '{"name": "a", "amount": %s, "time": "2024-01-01T00:00:%02dZ"}' % (amount, sec)
    rows = [("a", value(10, 2), 0, 0), ("a", value(0, 1), 0, 1), ("a", value(99, 3), 0, 2),
            (None, value(5, 4), 0, 3), ("a", '{"name": "a", "amount": ', 0, 4),
            ("a", value('"7"', 5), 0, 5), ("a", value(1.5, 6), 0, 6),
            ("a", '{"name": "a", "amount": 1}', 0, 7)]
    df = spark.createDataFrame(rows, "key string, value string, log_partition int, log_offset long")
    parsed = T.parse_transactions(df)
    reasons = {r.log_offset: r.reason for r in parsed.collect()}
    assert reasons == {0: None, 1: None, 2: None, 3: "null_key", 4: "unreadable_json", 5: None,
                       6: "bad_amount", 7: "bad_time"}
    run = T.running_balance(T.usable(parsed), slice_rows=2).orderBy("log_offset").collect()
    assert [(r["count"], r.balance, utc(r.time)) for r in run] == [
        (1, 10, ts(2024, 1, 1, 0, 0, 2)), (2, 10, ts(2024, 1, 1, 0, 0, 2)),
        (3, 109, ts(2024, 1, 1, 0, 0, 3)), (4, 116, ts(2024, 1, 1, 0, 0, 5))]
    snap = T.account_balance(T.usable(parsed)).collect()
    assert [(r.key, r["count"], r.balance) for r in snap] == [("a", 4, 116)]


def _reviews(spark, ratings, course=7, start=ts(2024, 3, 1)):
    rows = [(i, 0, i, start + timedelta(minutes=i), course, f"title {i}", r, start)
            for i, r in enumerate(ratings)]
    return spark.createDataFrame(rows, "review_id long, log_partition int, log_offset long, "
                                       "ingest_ts timestamp, course_id long, course_title string, "
                                       "rating string, created timestamp")


def test_rating_statistics_and_retractions(spark):
    stats = R.rating_stats(_reviews(spark, ["5.0", "4.5", "0.5", "5"])).first()
    assert (stats.count_reviews, stats.sum_rating, stats.average_rating) == (4, 15.0, 3.75)
    assert (stats.count_five_stars, stats.count_four_stars, stats.count_zero_star) == (1, 1, 1)
    assert stats.course_title == "title 3"
    signed = R.signed_rating_stats(_reviews(spark, ["5.0", "4.5", "0.5", "5", "-4.5"])).first()
    assert (signed.count_reviews, signed.sum_rating, signed.average_rating) == (3, 10.5, 3.5)
    assert (signed.count_five_stars, signed.count_four_stars, signed.count_zero_star) == (1, 0, 1)
    empty = R.signed_rating_stats(_reviews(spark, ["3.0", "-3.0"])).first()
    assert (empty.count_reviews, empty.sum_rating, empty.average_rating) == (0, 0.0, None)


def test_event_time_carries_forward(spark):
    epoch = ts(1970, 1, 1)
    created = [epoch - timedelta(milliseconds=1), epoch + timedelta(seconds=1), None,
               epoch + timedelta(seconds=3)]
    rows = [(0, i, c) for i, c in enumerate(created)]
    df = spark.createDataFrame(rows, "log_partition int, log_offset long, created timestamp")
    got = [utc(r.event_time) for r in R.assign_event_time(df, AS_OF, slice_rows=2).orderBy("log_offset").collect()]
    assert got == [AS_OF, epoch + timedelta(seconds=1), epoch + timedelta(seconds=1),
                   epoch + timedelta(seconds=3)]


def test_time_boundaries(spark):
    boundary = ts(2024, 1, 15, 12)
    df = spark.createDataFrame([(1, boundary), (2, boundary - timedelta(milliseconds=1))],
                               "review_id long, created timestamp")
    assert [r.review_id for r in R.drop_expired(df, AS_OF).collect()] == [1]
    assert R.window_end_after(AS_OF) == ts(2024, 4, 16)
    assert R.window_end_after(ts(2024, 4, 16)) == ts(2024, 4, 17)


def test_hopping_windows_hold_each_review_91_times(spark):
    df = _reviews(spark, ["4.0"]).withColumn("event_time", F.col("created"))
    windows = R.hopping_rating_stats(df)
    assert windows.count() == 91
    assert tuple(utc(v) for v in windows.agg(F.min("window_start"), F.max("window_end")).first()) == (
        ts(2024, 3, 1) - timedelta(days=90), ts(2024, 3, 1) + timedelta(days=91))


def test_first_copy_wins_and_one_retraction(spark):
    base = ts(2024, 1, 10)
    rows = [(1, 0, 0, base, 7, "t", "4.0", base - timedelta(days=1)),
            (1, 0, 1, base + timedelta(days=1), 7, "t", "1.0", base - timedelta(days=1)),
            (2, 0, 2, base, 7, "t", "5.0", base - timedelta(days=200)),
            (3, 0, 3, ts(2024, 4, 1), 7, "t", "3.0", ts(2024, 4, 1))]
    df = spark.createDataFrame(rows, "review_id long, log_partition int, log_offset long, ingest_ts timestamp, "
                                     "course_id long, course_title string, rating string, created timestamp")
    admitted = R.admit_recent(df)
    assert sorted((r.review_id, r.rating) for r in admitted.collect()) == [(1, "4.0"), (3, "3.0")]
    events = R.expire_and_retract(admitted, AS_OF)
    assert sorted((r.review_id, r.kind, r.rating) for r in events.collect()) == [
        (1, "admit", "4.0"), (1, "retract", "-4.0"), (3, "admit", "3.0")]
    trailing = R.trailing_rating_stats(admitted, AS_OF).first()
    assert (trailing.count_reviews, trailing.sum_rating, utc(trailing.last_review_time)) == (
        1, 3.0, ts(2024, 4, 1))
