"""Landing jobs for pager and produce-request bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import pages as PG
from ..operators import produce as PR
from ..session import run_folder
from ..sources.tables import read_table

REVIEW_COLUMNS = ["review_id", "course_id", "page", "title", "content", "rating", "created",
                  "modified", "user_name", "user_display_name"]


def land_review_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Typed review rows from the latest fetch of each page, unreadable bodies
    written to a quarantine with the reason; returns the reviews table."""
    fetches = PG.latest_fetches(read_table(spark, folder, "review_pages")).persist()
    base = run_folder(spark, "review-pages")
    fetches.where(F.col("reason").isNotNull()).select(
        "course_id", "page", "fetched_at", "reason").write.parquet(f"{base}/quarantine")
    PG.unique_reviews(PG.page_reviews(fetches)).select(*REVIEW_COLUMNS).write.parquet(f"{base}/reviews")
    fetches.unpersist()
    return spark.read.parquet(f"{base}/reviews")


def quarantined_review_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Latest fetches of pager bodies that cannot be read, with the reason."""
    fetches = PG.latest_fetches(read_table(spark, folder, "review_pages"))
    return fetches.where(F.col("reason").isNotNull()).select("course_id", "page", "fetched_at", "reason")


def review_backfill_order(spark: SparkSession, folder: str) -> DataFrame:
    """Replay order of each course's landed reviews: last page first, then creation time."""
    reviews = PG.page_reviews(PG.latest_fetches(read_table(spark, folder, "review_pages")))
    return PG.backfill_order(reviews).select("course_id", "review_id", "page", "seq")


def ingest_produce_requests(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of each produce-request body, values decoded to text;
    unreadable bodies are written to a quarantine."""
    parsed = PR.parse_requests(read_table(spark, folder, "produce_requests")).persist()
    base = run_folder(spark, "produce-requests")
    parsed.where(F.col("reason").isNotNull()).select("request_id", "topic", "reason") \
          .write.parquet(f"{base}/quarantine")
    rows = PR.record_rows(parsed)
    rows.write.parquet(f"{base}/records")
    parsed.unpersist()
    return spark.read.parquet(f"{base}/records")
