"""Post feed jobs over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import posts as P
from ..operators.latest_table import LatestTable
from ..operators.sinks import read_keyed_table, upsert_by_key
from ..session import run_folder
from ..sources.tables import LOG_ORDER, log_records, read_table


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return log_records(read_table(spark, folder, "post_feed"))


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return P.parse_posts(_records(spark, folder))


STATUS_COLUMNS = ["id", "id_str", "created_at", "text", "lang", "is_retweet", "user_id",
                  "followers_count", "friends_count"]


def ingest_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Typed statuses keyed by id (last record wins); deletion notices and
    unreadable records are written to their own tables beside them."""
    parsed = _parsed(spark, folder).persist()
    base = run_folder(spark, "statuses")
    P.latest_statuses(parsed, STATUS_COLUMNS).select(*STATUS_COLUMNS).write.parquet(f"{base}/statuses")
    P.deletion_notices(parsed).write.parquet(f"{base}/deletions")
    P.unreadable(parsed).write.parquet(f"{base}/quarantine")
    parsed.unpersist()
    return spark.read.parquet(f"{base}/statuses")


def status_deletions(spark: SparkSession, folder: str) -> DataFrame:
    """Deletion notices of the feed as (status_id, user_id) rows with their position."""
    return P.deletion_notices(_parsed(spark, folder))


def posts_high_followers(spark: SparkSession, folder: str, minimum: int = 10_000) -> DataFrame:
    """Records whose author has more than ``minimum`` followers, payload unchanged."""
    return P.followers_over(_records(spark, folder), minimum).select(
        "log_partition", "log_offset", "value")


def posts_by_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Statuses mentioning a tracked term as a whole word, any case and language."""
    statuses = P.latest_statuses(_parsed(spark, folder), ["lang", "text"])
    matched = statuses.select("id", "lang", P.matching_terms(F.col("text")).alias("matched_terms"))
    return matched.where(F.size("matched_terms") > 0)


def posts_high_friends(spark: SparkSession, folder: str, minimum: int = 500) -> DataFrame:
    """Statuses whose author follows more than ``minimum`` accounts."""
    statuses = P.latest_statuses(_parsed(spark, folder), ["has_user", "friends_count"])
    return statuses.where(F.col("has_user") & (F.col("friends_count") > minimum)) \
                   .select("id", "friends_count")


def posts_retweets(spark: SparkSession, folder: str) -> DataFrame:
    """Statuses that are retweets."""
    statuses = P.latest_statuses(_parsed(spark, folder), ["is_retweet", "text"])
    return statuses.where(F.col("is_retweet")).select("id", "text")


def quarantine_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Every record marked 'ok' or 'quarantined' with the reason it cannot be indexed;
    the quarantined records are written out with their reason."""
    marked = P.index_status(_parsed(spark, folder))
    base = run_folder(spark, "post-quarantine")
    marked.where(F.col("status") == "quarantined") \
          .select("log_partition", "log_offset", "value", "reason").write.parquet(f"{base}/quarantine")
    return marked.select("log_partition", "log_offset", "status", "reason")


def build_post_index(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Load the feed into a document table keyed by ``id_str``, then record the
    feed position reached.

    The last record of a post in log order holds, so parts of the feed may be
    loaded in any order and more than once.  The position is written only after
    the documents are committed, so a failed load is simply run again.
    """
    marked = P.index_status(_parsed(spark, folder))
    usable = marked.where(F.col("status") == "ok").select("doc_id", *LOG_ORDER, F.col("value").alias("source"))
    skipped = marked.where(F.col("status") != "ok").select(*LOG_ORDER, "reason")
    documents = LatestTable(spark, f"{target}/documents", ["doc_id"], LOG_ORDER)
    documents.create(usable.schema)
    documents.merge(usable)
    LatestTable(spark, f"{target}/skipped", ["log_partition", "log_offset"], ["ingest_ts"]).merge(skipped)
    LatestTable(spark, f"{target}/progress", ["log_partition"], ["log_offset"]).merge(marked.select("log_partition", "log_offset"))
    return documents.read()


def index_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of the post index: doc_id (the id_str) and source (the post JSON)."""
    target = run_folder(spark, "post-index")
    return build_post_index(spark, folder, target).select("doc_id", "source")


def count_indexed_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of documents the post index holds."""
    docs = index_posts(spark, folder)
    return docs.agg(F.count(F.lit(1)).alias("documents"))


def load_posts_by_position(spark: SparkSession, folder: str) -> DataFrame:
    """Statuses loaded into a table keyed by feed position with whitelisted
    fields; loading twice changes nothing."""
    v = F.col("__v")
    rows = _parsed(spark, folder).where(F.col("kind") == "status").select(
        "log_partition", "log_offset",
        F.try_variant_get(v, "$.id", "bigint").alias("id"),
        F.try_variant_get(v, "$.created_at", "string").alias("created_at"),
        F.try_variant_get(v, "$.text", "string").alias("text"),
        F.try_variant_get(v, "$.lang", "string").alias("lang"),
        F.try_variant_get(v, "$.is_retweet", "boolean").alias("is_retweet"))
    target = f"{run_folder(spark, 'posts-by-position')}/table"
    for _ in range(2):
        upsert_by_key(spark, rows, target, ["log_partition", "log_offset"])
    return read_keyed_table(spark, target).select(
        "log_partition", "log_offset", "id", "created_at", "text", "lang", "is_retweet")


def hashtag_counts_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """How many posts carry each hashtag on each UTC day, and how many authors wrote them."""
    return P.hashtag_counts(_parsed(spark, folder))
