"""Profile changelog and purchase enrichment jobs over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import changelog as CL
from ..sources.tables import log_records, read_table


def _changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "profile_changes")


def _purchases(spark: SparkSession, folder: str) -> DataFrame:
    # Rows with the same seq are one purchase delivered twice (equal rows).
    return log_records(read_table(spark, folder, "purchases"))


def _profiles(spark: SparkSession, folder: str) -> DataFrame:
    changes = _changes(spark, folder).select("user_key", "seq", "value")
    current = CL.latest_by_key(changes, ["user_key"], [F.col("seq")])
    return current.select("user_key", F.col("value").alias("profile"))


def latest_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Current profile per user; users whose last change is a deletion are absent."""
    current = CL.latest_by_key(_changes(spark, folder), ["user_key"], [F.col("seq")])
    return current.select("user_key", "value", "seq")


def compact_profile_log(spark: SparkSession, folder: str) -> DataFrame:
    """Last change per user as stored, deletions included."""
    last = CL.compact_changelog(_changes(spark, folder), ["user_key"], [F.col("seq")])
    return last.select("seq", "user_key", "value", "ingest_ts")


def _enriched(purchases: DataFrame, profiles: DataFrame, how: str, separator: str) -> DataFrame:
    joined = CL.enrich(purchases.select("seq", "user_key", F.col("value").alias("purchase")),
                       profiles, ["user_key"], how)
    text = F.concat(F.lit("Purchase=" + separator), F.col("purchase"), F.lit(", UserInfo=["),
                    F.coalesce(F.col("profile"), F.lit("null")), F.lit("]"))
    return joined.select("seq", "user_key", "purchase", "profile", text.alias("enriched"))


def enrich_purchases_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases with the user's current profile; purchases without one are dropped."""
    return _enriched(_purchases(spark, folder), _profiles(spark, folder), "inner", " ")


def enrich_purchases_left(spark: SparkSession, folder: str) -> DataFrame:
    """Every purchase with the user's current profile, null where there is none."""
    return _enriched(_purchases(spark, folder), _profiles(spark, folder), "left", "")


def enrich_purchases_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Each purchase with the profile as it stood when the purchase arrived."""
    purchases = _purchases(spark, folder).select("seq", "user_key", F.col("value").alias("purchase"))
    out = CL.enrich_as_of(purchases, _changes(spark, folder), "user_key", "seq", "value")
    return out.select("seq", "user_key", "purchase", "profile",
                      F.col("profile").isNotNull().alias("matched"))
