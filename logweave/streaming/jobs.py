"""Structured Streaming jobs over landed tables read as streams.

Every job reads its table(s) with ``readStream``, keeps its state and
progress in a checkpoint under ``work``, writes to an idempotent sink, and
returns the sink's table once all available input is processed.  Running a
job again with the same ``work`` folder resumes from the checkpoint: records
already applied are not applied again.

Sinks are either Spark's file sink (exactly-once through its commit log) or
a keyed table written from ``foreachBatch`` with the batch id, which skips a
batch that was already committed (see :mod:`logweave.operators.sinks`).
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ratings import STAT_COLUMNS
from ..functions.times import at_least_epoch, day_number, instant
from ..operators import choices as C
from ..operators import posts as P
from ..operators import reviews as R
from ..operators import transactions as T
from ..operators import words as W
from ..operators.batch_table import BatchTable
from ..operators.sinks import read_keyed_table
from ..operators.stateful import ADMISSIONS, admit_then_retract, first_in_log, transform_by_key
from ..session import run_folder
from ..sources.logs import stream_text_lines
from ..sources.tables import POSITION, read_table, stream_table
from .runner import drop_redelivered, maintain_aggregate, run_available
from .tables import AS_OF, keep_daily_sums, replace_rows, result_table, split_reviews

RECENT_DAYS = 90


def _work(spark: SparkSession, work: str | None, name: str) -> str:
    return work or run_folder(spark, name)


# -- word counts -------------------------------------------------------------

def word_count_stream(spark: SparkSession, folder: str, work: str | None = None,
                      files_per_trigger: int | None = None) -> DataFrame:
    """Word counts kept current in a keyed table as text lines arrive."""
    work = _work(spark, work, "word-count-stream")
    counts = W.word_count(stream_table(spark, folder, "text_lines", files_per_trigger))
    maintain_aggregate(counts, ["word"], f"{work}/table", f"{work}/checkpoint", "word_count_stream")
    return read_keyed_table(spark, f"{work}/table").select("word", "occurrences")


# -- account balances --------------------------------------------------------

def balance_table_exactly_once(spark: SparkSession, folder: str, work: str | None = None,
                               files_per_trigger: int | None = None) -> DataFrame:
    """Account balances kept current from the transaction stream; unreadable
    transactions go to a quarantine folder by a second query."""
    work = _work(spark, work, "balance-stream")
    records = drop_redelivered(stream_table(spark, folder, "txn_log", files_per_trigger),
                               POSITION)
    parsed = T.parse_transactions(records)
    balances = T.usable(parsed).groupBy("key").agg(
        F.count(F.lit(1)).alias("count"), F.sum("amount").cast("long").alias("balance"),
        F.max("time").alias("time"))

    def finish(batch: DataFrame) -> DataFrame:
        return batch.withColumn("time", at_least_epoch(F.col("time")))

    maintain_aggregate(balances, ["key"], f"{work}/table", f"{work}/checkpoint", "balance_stream",
                       finish=finish)
    bad = T.quarantined(parsed).select("log_partition", "log_offset", "key", "value", "reason")
    run_available(lambda: bad.writeStream.format("parquet").option("path", f"{work}/quarantine"),
                  f"{work}/checkpoint-quarantine", "balance_quarantine")
    return read_keyed_table(spark, f"{work}/table").select("key", "count", "balance", "time")


# -- reviews -----------------------------------------------------------------

def _review_stream(spark: SparkSession, folder: str, files_per_trigger: int | None) -> DataFrame:
    feed = stream_table(spark, folder, "review_feed", files_per_trigger)
    return feed.select(
        "review_id", "log_partition", "log_offset", "ingest_ts",
        F.col("course.id").alias("course_id"), F.col("course.title").alias("course_title"),
        "rating", "created")


def course_stats_stream(spark: SparkSession, folder: str, work: str | None = None,
                        files_per_trigger: int | None = None) -> DataFrame:
    """All-time course statistics over valid reviews, kept current in a keyed table."""
    work = _work(spark, work, "course-stats-stream")
    records = drop_redelivered(_review_stream(spark, folder, files_per_trigger), POSITION)
    stats = R.rating_stats(R.valid_reviews(records))
    maintain_aggregate(stats, ["course_id"], f"{work}/table", f"{work}/checkpoint", "course_stats_stream")
    return read_keyed_table(spark, f"{work}/table").select(*STAT_COLUMNS)


def review_split_stream(spark: SparkSession, folder: str, work: str | None = None,
                        files_per_trigger: int | None = None) -> DataFrame:
    """Arriving review records routed to valid and fraud outputs, with all fields.

    ``counts`` beside them has the number of records of each route and batch.
    """
    work = _work(spark, work, "review-split-stream")
    split_reviews(spark, folder, work, files_per_trigger)
    records = BatchTable(spark, f"{work}/records")
    return spark.read.parquet(*records.batches().values()).select("review_id", "log_partition", "log_offset", "route")


def _keep_admitted(spark: SparkSession, folder: str, work: str, files_per_trigger: int | None,
                   name: str) -> DataFrame:
    """The table of admitted reviews, kept current: per id the first recent
    record in log order.  An earlier record that arrives later takes its place."""
    admitted = R.admit_recent(_review_stream(spark, folder, files_per_trigger), RECENT_DAYS)
    maintain_aggregate(admitted, ["review_id"], f"{work}/admitted", f"{work}/checkpoint", name)
    return read_keyed_table(spark, f"{work}/admitted")


def _newest_arrival(admitted: DataFrame) -> datetime:
    newest = admitted.agg(F.unix_micros(F.max("ingest_ts"))).first()[0] or 0
    return datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=newest)


def dedup_recent_reviews_stream(spark: SparkSession, folder: str, work: str | None = None,
                                files_per_trigger: int | None = None) -> DataFrame:
    """First-copy-wins admission of reviews at most 90 days old on arrival."""
    work = _work(spark, work, "dedup-stream")
    admitted = _keep_admitted(spark, folder, work, files_per_trigger, "dedup_recent_reviews_stream")
    return admitted.select(
        "review_id", "log_partition", "log_offset", "course_id", "rating", "created", "ingest_ts")


def transform_reviews_by_key(spark: SparkSession, folder: str, work: str | None = None,
                             files_per_trigger: int | None = None,
                             as_of: datetime | None = None) -> DataFrame:
    """An 'admit' row per review id for its first recent copy, and a 'retract'
    row, with the rating negated, once it is over 90 days old.

    Both follow from the stored table of admitted reviews, so a review counts
    however late it arrives.  Age is taken at ``as_of``, by default the newest
    log time admitted.
    """
    work = _work(spark, work, "transform-by-key")
    admitted = _keep_admitted(spark, folder, work, files_per_trigger, "transform_by_key")
    events = R.expire_and_retract(admitted, as_of or _newest_arrival(admitted), RECENT_DAYS)
    return events.select("review_id", "kind", "course_id", "rating", "created")


def review_admissions_by_timer(spark: SparkSession, folder: str, work: str | None = None,
                               files_per_trigger: int | None = None) -> DataFrame:
    """The same kinds of rows, written once and for good by a function with a timer for each review.

    The first copy to land is admitted.  A run's clock stands at the newest log
    time that has landed; reviews that are older by then are taken back.
    """
    work = _work(spark, work, "admissions-by-timer")
    newest = _newest_arrival(read_table(spark, folder, "review_feed"))
    reviews = _review_stream(spark, folder, files_per_trigger).where(
        R.is_recent_on_arrival(F.col("created"), F.col("ingest_ts"), RECENT_DAYS)).select(
        "review_id", F.unix_micros("ingest_ts").alias("ingest_micros"), *POSITION, "course_id", "rating",
        F.unix_micros("created").alias("created_micros"))
    events = transform_by_key(reviews, ["review_id"], admit_then_retract(RECENT_DAYS), ADMISSIONS,
                              now=instant(newest), merge=first_in_log)
    run_available(lambda: events.writeStream.format("parquet").option("path", f"{work}/events"),
                  f"{work}/checkpoint", "review_admissions_by_timer")
    return spark.read.schema(ADMISSIONS).parquet(f"{work}/events").select(
        "review_id", "kind", "course_id", "rating", F.timestamp_micros("created_micros").alias("created"))


def course_stats_trailing_stream(spark: SparkSession, folder: str, work: str | None = None,
                                 files_per_trigger: int | None = None,
                                 as_of: datetime | None = None) -> DataFrame:
    """Trailing 90-day course statistics over the admitted reviews.

    The stream keeps the admitted reviews; those that have expired at
    ``as_of``, by default the newest log time admitted, no longer count.
    """
    work = _work(spark, work, "trailing-stream")
    admitted = _keep_admitted(spark, folder, work, files_per_trigger, "course_stats_trailing_stream")
    return R.trailing_rating_stats(admitted, as_of or _newest_arrival(admitted))


# -- posts -------------------------------------------------------------------

def posts_high_followers_stream(spark: SparkSession, folder: str, work: str | None = None,
                                files_per_trigger: int | None = None) -> DataFrame:
    """Records whose author has more than 10,000 followers, passed on as they arrive."""
    work = _work(spark, work, "followers-stream")
    feed = drop_redelivered(stream_table(spark, folder, "post_feed", files_per_trigger), POSITION)
    kept = P.followers_over(feed).select("log_partition", "log_offset", "value")
    run_available(lambda: kept.writeStream.format("parquet").option("path", f"{work}/posts"),
                  f"{work}/checkpoint", "posts_high_followers_stream")
    return spark.read.parquet(f"{work}/posts")


# -- profiles and choices ----------------------------------------------------

def latest_profiles_stream(spark: SparkSession, folder: str, work: str | None = None,
                           files_per_trigger: int | None = None) -> DataFrame:
    """Current profile table kept up to date from the changelog stream;
    a deletion removes its key."""
    work = _work(spark, work, "profiles-stream")
    changes = stream_table(spark, folder, "profile_changes", files_per_trigger)
    latest = changes.groupBy("user_key").agg(
        F.max_by(F.struct("value", "seq"), F.col("seq")).alias("last"))
    def finish(batch: DataFrame) -> DataFrame:
        return batch.select("user_key", "last.value", "last.seq")

    maintain_aggregate(latest, ["user_key"], f"{work}/table", f"{work}/checkpoint",
                       "latest_profiles_stream", finish=finish,
                       delete=lambda rows: F.col("value").isNull())
    return read_keyed_table(spark, f"{work}/table").select("user_key", "value", "seq")


def colour_counts_stream(spark: SparkSession, folder: str, work: str | None = None,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Users per current colour, from a table of each user's latest choice
    that is kept current as choices arrive, in any order.  A colour that lost
    all its users stays at 0."""
    work = _work(spark, work, "colour-stream")
    kept = C.parse_choices(stream_table(spark, folder, "choice_lines", files_per_trigger))
    latest = kept.groupBy("user").agg(
        F.max_by("colour", F.struct("ingest_ts", *POSITION)).alias("colour"),
        F.collect_set("colour").alias("chosen"))  # at most every allowed colour
    maintain_aggregate(latest, ["user"], f"{work}/table", f"{work}/checkpoint", "colour_counts_stream")
    users = read_keyed_table(spark, f"{work}/table")
    each = users.select("colour", F.explode("chosen").alias("value"))
    return each.groupBy(F.col("value").alias("colour")).agg(F.count_if(F.col("value") == F.col("colour")).alias("users"))


# -- text files --------------------------------------------------------------

def ingest_text_folder(spark: SparkSession, source: str, work: str,
                       files_per_trigger: int | None = None) -> DataFrame:
    """Load the UTF-8 text files under ``source`` as one record per line into
    ``work``; files added since the last run are picked up, each file once."""
    lines = stream_text_lines(spark, source, files_per_trigger)
    run_available(lambda: lines.writeStream.format("parquet").option("path", f"{work}/lines"),
                  f"{work}/checkpoint", "ingest_text_files")
    return spark.read.parquet(f"{work}/lines").select("value")


# -- the end-to-end review pipeline ------------------------------------------

def review_pipeline_stream(spark: SparkSession, folder: str, work: str | None = None,
                           files_per_trigger: int | None = None, as_of: datetime = AS_OF) -> DataFrame:
    """The review pipeline as two checkpointed streaming queries over the feed:

    1. every record into the valid and fraud outputs, with counts per batch;
    2. the valid records' sums per course and day.

    Statistics of all time and of the current 91-day window follow from the
    sums and are upserted into a table each.  Returns both with a ``scope`` column.
    """
    work = _work(spark, work, "review-pipeline")
    split_reviews(spark, folder, f"{work}/split", files_per_trigger)
    daily = keep_daily_sums(spark, folder, f"{work}/sums", files_per_trigger, "review_pipeline", as_of)
    end = day_number(instant(R.window_end_after(as_of)))
    scoped = []
    for scope, days in (("all_time", daily), ("recent", daily.where((F.col("day") >= end - R.WINDOW_DAYS) & (F.col("day") < end)))):
        stats = R.stats_of_days(days)
        table = result_table(spark, f"{work}/{scope}", ["course_id"], stats)
        replace_rows(table, stats)
        scoped.append(table.read().select(F.lit(scope).alias("scope"), *STAT_COLUMNS))
    return scoped[0].unionByName(scoped[1])
