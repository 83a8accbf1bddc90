"""Review analytics jobs over a folder of landed tables.

Each job takes ``(spark, folder)`` and returns a DataFrame; jobs that write
tables put them in a fresh run folder under the session's shared folder and
return what they read back.  ``as_of`` stands in for the wall clock so that
results are repeatable.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.ratings import STAT_COLUMNS
from ..functions.times import instant
from ..operators import reviews as R
from ..operators.sinks import read_keyed_table, upsert_by_key
from ..session import run_folder
from ..sources.tables import log_records, read_table

AS_OF = datetime(2024, 4, 15, 12, 0, tzinfo=timezone.utc)
# Ingest time that separates the first and second statistics batch of the upsert job.
UPSERT_SPLIT = datetime(2024, 1, 1, tzinfo=timezone.utc)


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return R.review_records(read_table(spark, folder, "review_feed"))


def course_stats_all_time(spark: SparkSession, folder: str) -> DataFrame:
    """All-time rating statistics per course over valid review records."""
    return R.rating_stats(R.valid_reviews(_records(spark, folder)))


def write_split(spark: SparkSession, records: DataFrame, out: str) -> dict[str, int]:
    """Write routed records under ``out/records`` (one folder per route, all
    fields) and the per-route record counts, observed during that write,
    under ``out/route_counts``; returns the counts."""
    counts = Observation("route_counts")
    counted = R.with_route(records).observe(
        counts, F.count_if(F.col("route") == "valid").alias("valid"),
        F.count_if(F.col("route") == "fraud").alias("fraud"))
    counted.write.partitionBy("route").parquet(f"{out}/records")
    report = {route: int(counts.get[route]) for route in ("valid", "fraud")}
    spark.createDataFrame(list(report.items()), "route string, records long") \
         .write.parquet(f"{out}/route_counts")
    return report


def split_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Route each review record to 'valid' or 'fraud' by the 5% hash rule,
    write both record sets with all fields and a report of counts per route.

    Returns review_id, position and route, read back from the written tables.
    """
    out = run_folder(spark, "review-split")
    write_split(spark, log_records(read_table(spark, folder, "review_feed")), out)
    back = spark.read.parquet(f"{out}/records")
    return back.select("review_id", "log_partition", "log_offset", "route")


def fraud_share_by_course(spark: SparkSession, folder: str) -> DataFrame:
    """Per course, records routed valid and fraud, and the fraud share."""
    routed = R.with_route(_records(spark, folder))
    fraud = (F.col("route") == "fraud")
    grouped = routed.groupBy("course_id").agg(
        F.count_if(~fraud).alias("valid_records"), F.count_if(fraud).alias("fraud_records"))
    return grouped.withColumn(
        "fraud_share",
        F.col("fraud_records") / (F.col("valid_records") + F.col("fraud_records")).cast("double"))


def _valid_with_event_time(spark: SparkSession, folder: str, as_of: datetime) -> DataFrame:
    # Event times carry forward along the whole log partition, fraud records
    # included, so the carry is computed before routing.
    timed = R.assign_event_time(_records(spark, folder), as_of)
    return R.valid_reviews(timed)


def course_stats_recent_window(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Statistics over valid records in the 91-day window ending at the next
    UTC midnight after ``as_of``."""
    return R.current_window_stats(_valid_with_event_time(spark, folder, as_of), as_of)


def course_stats_hopping_windows(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Statistics per course for every 91-day window advancing daily."""
    return R.hopping_rating_stats(_valid_with_event_time(spark, folder, as_of))


def course_stats_running(spark: SparkSession, folder: str) -> DataFrame:
    """A course's all-time statistics right after each valid record."""
    return R.running_rating_stats(R.valid_reviews(_records(spark, folder)))


def assign_review_event_time(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Every review record with a usable event time."""
    timed = R.assign_event_time(_records(spark, folder), as_of)
    return timed.select("log_partition", "log_offset", "review_id", "event_time")


def drop_expired_reviews(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Review records at most 91 days old at ``as_of``, the boundary included."""
    kept = R.drop_expired(_records(spark, folder), as_of)
    return kept.select("log_partition", "log_offset", "review_id", "created")


def dedup_recent_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Each review once, from its first copy that was at most 90 days old on arrival."""
    admitted = R.admit_recent(_records(spark, folder))
    return admitted.select("review_id", "log_partition", "log_offset", "course_id", "rating",
                           "created", "ingest_ts")


def expire_and_retract_reviews(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Admitted reviews, plus a negated retraction for each one expired by ``as_of``."""
    events = R.expire_and_retract(R.admit_recent(_records(spark, folder)), as_of)
    return events.select("review_id", "kind", "course_id", "rating", "created")


def course_stats_trailing_exact(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Exact trailing 90-day statistics per course at ``as_of``."""
    return R.trailing_rating_stats(R.admit_recent(_records(spark, folder)), as_of)


def upsert_course_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Load statistics in two batches (before and from 2024-01-01 by ingest
    time) into a keyed table that does not exist yet, replay the second
    batch, and return the table."""
    valid = R.valid_reviews(_records(spark, folder))
    split = F.col("ingest_ts") < instant(UPSERT_SPLIT)
    first = R.rating_stats(valid.where(split))
    second = R.rating_stats(valid.where(~split))
    target = f"{run_folder(spark, 'course-stats')}/table"
    for batch in (first, second, second):
        upsert_by_key(spark, batch, target, ["course_id"])
    return read_keyed_table(spark, target).select(*STAT_COLUMNS)


def review_analytics_run(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """End-to-end review job in batch: split the records into valid and fraud
    tables, upsert all-time and current-window statistics into keyed tables,
    and return both tables with a ``scope`` column."""
    base = run_folder(spark, "review-analytics")
    records = _records(spark, folder)
    timed = R.with_route(R.assign_event_time(records, as_of))
    timed.write.partitionBy("route").parquet(f"{base}/records")
    stored = spark.read.parquet(f"{base}/records")
    valid = stored.where(F.col("route") == "valid")
    upsert_by_key(spark, R.rating_stats(valid), f"{base}/all_time", ["course_id"])
    upsert_by_key(spark, R.current_window_stats(valid, as_of), f"{base}/recent", ["course_id"])
    all_time = read_keyed_table(spark, f"{base}/all_time").withColumn("scope", F.lit("all_time"))
    recent = read_keyed_table(spark, f"{base}/recent").withColumn("scope", F.lit("recent"))
    return all_time.unionByName(recent).select("scope", *STAT_COLUMNS)
