"""Landed review-pager bodies: ``{count, next, previous, results: [review]}``.

Each fetched page becomes one row per review; a page fetched twice counts
once (its latest fetch), unreadable bodies are quarantined and an empty
``results`` array yields nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import jsonpaths as J
from ..functions.times import parse_iso, parse_iso_or_utc
from .running import Agg, running_aggregates


def latest_fetches(pages: DataFrame) -> DataFrame:
    """Per (course_id, page), the row with the latest ``fetched_at``, parsed,
    with ``reason`` null when the body is an object holding a results array."""
    latest = pages.groupBy("course_id", "page").agg(
        F.max_by(F.struct("fetched_at", "body"), F.col("fetched_at")).alias("__l"))
    flat = latest.select("course_id", "page", "__l.fetched_at", "__l.body") \
                 .withColumn("__v", J.parse(F.col("body")))
    parsed = F.col("__v")
    results_type = J.json_type(F.try_variant_get(parsed, "$.results", "variant"))
    reason = (F.when(parsed.isNull(), F.lit("unreadable_json"))
              .when(~J.is_object(F.col("body"), parsed), F.lit("not_an_object"))
              .when(F.coalesce(results_type, F.lit("")) != "ARRAY", F.lit("no_results_array")))
    return flat.withColumn("reason", reason)


def page_reviews(fetches: DataFrame) -> DataFrame:
    """One typed row per result of each readable page, with its position."""
    ok = fetches.where(F.col("reason").isNull())
    items = ok.select("course_id", "page", "fetched_at",
                      F.posexplode(F.try_variant_get(F.col("__v"), "$.results", "array<variant>"))
                      .alias("pos", "r"))
    r = F.col("r")
    rating = J.get(r, "$.rating", "double")
    return items.select(
        J.get(r, "$.id", "bigint").alias("review_id"), "course_id", "page", "fetched_at", "pos",
        J.get(r, "$.title", "string").alias("title"),
        J.get(r, "$.content", "string").alias("content"),
        F.when(rating.isNotNull(), F.format_string("%.1f", rating)).alias("rating"),
        parse_iso(J.get(r, "$.created", "string")).alias("created"),
        parse_iso(J.get(r, "$.modified", "string")).alias("modified"),
        J.get(r, "$.user.name", "string").alias("user_name"),
        J.get(r, "$.user.display_name", "string").alias("user_display_name"))


def unique_reviews(reviews: DataFrame) -> DataFrame:
    """A review id met more than once keeps the row of the latest fetch, then the lower page."""
    fields = [c for c in reviews.columns if c != "review_id"]
    best = reviews.groupBy("review_id").agg(F.max_by(
        F.struct(*fields), F.struct(F.col("fetched_at"), -F.col("page"), -F.col("pos"))).alias("__b"))
    return best.select("review_id", *[F.col(f"__b.{c}").alias(c) for c in fields])


def backfill_order(reviews: DataFrame) -> DataFrame:
    """Replay order per course: last page first, then by creation time
    (unparseable first), then position in the page; ``seq`` counts from 1.

    Numbered per (course, page) segment with a carry from the earlier
    segments, so a course with many pages spreads over many tasks.
    """
    # Ascending sort keys: the negated page, then created with nulls first.
    staged = (reviews.withColumn("__neg_page", -F.col("page"))
                     .withColumn("__created", F.coalesce(F.unix_micros("created"),
                                                         F.lit(-(1 << 63)).cast("long"))))
    numbered = running_aggregates(
        staged, ["course_id"], [F.col("__neg_page"), F.col("__created"), F.col("pos")],
        F.col("__neg_page"), [Agg("seq", "sum", F.lit(1).cast("long"))])
    return numbered.drop("__neg_page", "__created")


def page_elements(pages: DataFrame) -> DataFrame:
    """One row per element of every body's ``results``, and one per body without them.

    ``reason`` is null for a review: an element with an integer id and a
    numeric rating.  ``pos`` counts the elements of a body from 0.  A page
    fetched several times gives its elements each time.
    """
    body, items = F.col("__v"), F.try_variant_get("__v", "$.results", "array<variant>")
    readable = J.is_object(F.col("body"), body) & (J.json_type(F.try_variant_get(body, "$.results", "variant")) == "ARRAY")
    parsed = pages.select("course_id", "page", "fetched_at", "body").withColumn("__v", J.parse(F.col("body")))
    bodies = parsed.withColumn("reason", F.when(body.isNull(), "unreadable_json").when(
        ~F.coalesce(readable, F.lit(False)), "no_results_array"))
    # An unreadable body keeps one row; a readable one without results has none.
    rows = bodies.withColumn("items", F.when(F.col("reason").isNull(), items).otherwise(F.array(F.lit(None).cast("variant")))) \
                 .select("course_id", "page", "fetched_at", "reason", F.posexplode("items").alias("pos", "r"))
    r, rating = F.col("r"), F.try_variant_get("r", "$.rating", "variant")
    is_integer = J.json_type(F.try_variant_get(r, "$.id", "variant")).isin("BIGINT")
    is_number = J.json_type(rating).isin("BIGINT", "DOUBLE", "FLOAT", "DECIMAL")
    created = J.get(r, "$.created", "string")
    return rows.select(
        J.get(r, "$.id", "bigint").alias("review_id"), "course_id", "page", "fetched_at", "pos",
        J.get(r, "$.title", "string").alias("title"), J.get(r, "$.content", "string").alias("content"),
        J.get(r, "$.rating", "double").alias("rating"),
        parse_iso_or_utc(created).alias("created"), parse_iso_or_utc(J.get(r, "$.modified", "string")).alias("modified"),
        J.get(r, "$.user.title", "string").alias("user_title"), J.get(r, "$.user.name", "string").alias("user_name"),
        J.get(r, "$.user.display_name", "string").alias("user_display_name"),
        F.when(F.col("reason").isNotNull(), F.col("reason"))
         .when(~F.coalesce(is_integer, F.lit(False)), "no_integer_id")
         .when(~F.coalesce(is_number, F.lit(False)), "no_numeric_rating").alias("reason"),
        F.to_json(r).alias("element"))
