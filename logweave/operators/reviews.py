"""Course review analytics.

A review record carries ``review_id``, its log position, ``ingest_ts``, the
course (``course_id``, ``course_title``), a ``rating`` text and the
``created`` time.  The operators here route records, compute course rating
statistics (all-time, per hopping window, in the current window, as a
changelog, with retractions) and handle time: event-time assignment, expiry
and first-copy-wins admission.

Statistic rows have the columns of :data:`STAT_COLUMNS`: per course the
title of the last record in log order, the count and sum of ratings, their
mean, six star-bucket counts and the latest ``created`` time (never before
the epoch).
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.hashing import hash_route
from ..functions.ratings import (BUCKET_COLUMNS, STAR_BUCKETS, STAT_COLUMNS, bucket_flag,
                                 is_retraction, rating_value, unsigned_text)
from ..functions.times import (MICROS_PER_DAY, at_least_epoch, day_number, day_start, instant,
                               is_usable_time)
from ..sources.tables import LOG_ORDER, log_records
from .running import Agg, running_aggregates

# Length of the hopping statistics window and of the review expiry horizons.
WINDOW_DAYS = 91
RECENT_DAYS = 90
# Order-preserving slices of the log used to split running aggregates.
HOUR_MICROS = 3_600_000_000
OFFSET_SLICE = 1 << 16


def review_records(feed: DataFrame) -> DataFrame:
    """Flatten a review feed to one row per log position.

    Keeps the columns the review jobs use; nested course fields become
    ``course_id`` and ``course_title``.
    """
    flat = feed.select(
        "review_id", "log_partition", "log_offset", "ingest_ts",
        F.col("course.id").alias("course_id"), F.col("course.title").alias("course_title"),
        "rating", "created",
    )
    return log_records(flat)


def order_cols(prefix: str = "") -> list[Column]:
    return [F.col(prefix + c) for c in LOG_ORDER]


def with_route(df: DataFrame, id_col: str = "review_id", percent: int = 5) -> DataFrame:
    """Add ``route``: 'fraud' for the repeatable ``percent`` hash share, else 'valid'."""
    return df.withColumn("route", hash_route(F.col(id_col), percent))


def valid_reviews(df: DataFrame) -> DataFrame:
    return with_route(df).where(F.col("route") == "valid").drop("route")


def _stat_aggs(weight: Column, value: Column, bucket_text: Column, title: Column,
               order: Column, created: Column) -> list[Column]:
    aggs = [
        F.max_by(title, order).alias("course_title"),
        F.sum(weight).cast("long").alias("count_reviews"),
        F.sum(value).alias("sum_rating"),
        F.max(created).alias("last_review_time"),
    ]
    aggs += [F.sum(weight * bucket_flag(bucket_text, c)).cast("long").alias(c)
             for c in BUCKET_COLUMNS]
    return aggs


def _finish_stats(df: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    count = F.col("count_reviews")
    avg = F.when(count != 0, F.col("sum_rating") / count.cast("double"))
    out = (df.withColumn("average_rating", avg)
             .withColumn("last_review_time", at_least_epoch(F.col("last_review_time"))))
    return out.select(*(extra_keys or []), *STAT_COLUMNS)


def rating_stats(df: DataFrame, key: str = "course_id", order: list[Column] | None = None,
                 group_extra: list[str] | None = None) -> DataFrame:
    """All-time statistics per ``key``: every record counts, copies of a review included.

    One aggregate pass; Spark combines partial aggregates on each task before
    the shuffle, so a course holding much of the log costs one row per task.
    """
    order_struct = F.struct(*(order or order_cols()))
    grouped = df.groupBy(key, *(group_extra or [])).agg(*_stat_aggs(
        F.lit(1), rating_value(F.col("rating")), F.col("rating"), F.col("course_title"),
        order_struct, F.col("created")))
    out = grouped if key == "course_id" else grouped.withColumnRenamed(key, "course_id")
    return _finish_stats(out, group_extra)


def signed_rating_stats(df: DataFrame, order: list[Column] | None = None) -> DataFrame:
    """Statistics where a rating with a leading minus retracts a review.

    A retraction takes one from the count and from the bucket of its
    unsigned text and its value from the sum.  A course whose count falls to
    0 keeps its row with a null mean; the latest time never moves back.
    """
    rating = F.col("rating")
    retraction = is_retraction(rating)
    weight = F.when(retraction, F.lit(-1)).otherwise(F.lit(1))
    value = F.when(retraction, -rating_value(unsigned_text(rating))).otherwise(rating_value(rating))
    order_struct = F.struct(*(order or order_cols()))
    grouped = df.groupBy("course_id").agg(*_stat_aggs(
        weight, value, unsigned_text(rating), F.col("course_title"), order_struct, F.col("created")))
    return _finish_stats(grouped)


def running_rating_stats(df: DataFrame, slice_micros: int = HOUR_MICROS) -> DataFrame:
    """Changelog of all-time statistics: a course's figures right after each record.

    Split by (course, hour of ingest time) so a busy course is spread over
    many tasks; see :func:`running_aggregates`.
    """
    value = rating_value(F.col("rating"))
    aggs = [
        Agg("count_reviews", "sum", F.lit(1).cast("long")),
        Agg("sum_rating", "sum", value),
        Agg("last_review_time", "max", F.col("created")),
        Agg("__title", "last", F.struct(F.col("course_title").alias("t"))),
    ] + [Agg(c, "sum", bucket_flag(F.col("rating"), c).cast("long")) for c in BUCKET_COLUMNS]
    bucket = F.floor(F.unix_micros("ingest_ts") / F.lit(slice_micros)).cast("long")
    run = running_aggregates(df, ["course_id"], order_cols(), bucket, aggs)
    run = run.withColumn("course_title", F.col("__title.t")).drop("__title")
    return _finish_stats(run, ["review_id", "log_partition", "log_offset"])


def assign_event_time(df: DataFrame, as_of: datetime, time_col: str = "created",
                      slice_rows: int = OFFSET_SLICE) -> DataFrame:
    """Add ``event_time``: ``time_col`` when usable, else the last usable time
    of an earlier record of the same log partition (by offset), else ``as_of``.
    """
    usable = F.when(is_usable_time(F.col(time_col)), F.col(time_col))
    bucket = F.floor(F.col("log_offset") / F.lit(slice_rows)).cast("long")
    carried = running_aggregates(df, ["log_partition"], [F.col("log_offset")], bucket,
                                 [Agg("__last_usable", "last", usable)])
    return (carried.withColumn("event_time", F.coalesce("__last_usable", instant(as_of)))
                   .drop("__last_usable"))


def drop_expired(df: DataFrame, as_of: datetime, max_age_days: int = WINDOW_DAYS,
                 time_col: str = "created") -> DataFrame:
    """Keep rows whose ``time_col`` plus ``max_age_days`` is at or after ``as_of``."""
    cutoff = instant(as_of - timedelta(days=max_age_days))
    return df.where(F.col(time_col) >= cutoff)


def window_end_after(as_of: datetime) -> datetime:
    """The next UTC midnight strictly after ``as_of`` (a midnight maps to the next one)."""
    as_of = as_of.astimezone(timezone.utc) if as_of.tzinfo else as_of.replace(tzinfo=timezone.utc)
    day = datetime(as_of.year, as_of.month, as_of.day, tzinfo=timezone.utc)
    return day + timedelta(days=1)


def current_window_stats(df: DataFrame, as_of: datetime, days: int = WINDOW_DAYS) -> DataFrame:
    """Statistics over records whose ``event_time`` is in the window of ``days``
    ending at the next UTC midnight after ``as_of``.

    The same rows the hopping windows would hold for that one window, found
    by a range filter instead of expanding every row into all its windows.
    """
    end = window_end_after(as_of)
    start = end - timedelta(days=days)
    inside = df.where((F.col("event_time") >= instant(start)) & (F.col("event_time") < instant(end)))
    return rating_stats(inside)


def daily_rating_sums(df: DataFrame) -> DataFrame:
    """Sums per course and UTC day of ``event_time``, from which statistics of any days follow."""
    order_struct = F.struct(*order_cols())
    return df.withColumn("day", day_number(F.col("event_time"))).groupBy("course_id", "day").agg(
        F.max(order_struct).alias("last"),
        F.max_by(F.col("course_title"), order_struct).alias("course_title"),
        F.count(F.lit(1)).alias("count_reviews"),
        F.sum(rating_value(F.col("rating"))).alias("sum_rating"),
        F.max("created").alias("last_review_time"),
        *[F.sum(bucket_flag(F.col("rating"), c)).cast("long").alias(c) for c in BUCKET_COLUMNS],
    )


def _add_up(sums: DataFrame, keys: list[str], last: str) -> DataFrame:
    return sums.groupBy(*keys).agg(
        F.max(last).alias(last),
        F.sum("count_reviews").cast("long").alias("count_reviews"),
        F.sum("sum_rating").alias("sum_rating"),
        F.max("last_review_time").alias("last_review_time"),
        *[F.sum(c).cast("long").alias(c) for c in BUCKET_COLUMNS])


def add_daily_sums(daily: DataFrame, keys: list[str]) -> DataFrame:
    """Put rows of :func:`daily_rating_sums` together by ``keys``, such as those of several batches by course and day."""
    titled = daily.withColumn("last", F.struct("last", "course_title"))
    return _add_up(titled, keys, "last").withColumns({"course_title": F.col("last.course_title"), "last": F.col("last.last")})


def stats_of_days(daily: DataFrame) -> DataFrame:
    """Statistics per course over all given days."""
    return _finish_stats(add_daily_sums(daily, ["course_id"]))


def hopping_stats_of_days(daily: DataFrame, size_days: int = WINDOW_DAYS) -> DataFrame:
    """Statistics per course and window of ``size_days``, from one row per course and day.

    Each daily row feeds the ``size_days`` windows that hold its day.  The
    title of a window is that of its last record in log order: each day's last
    record gets a rank within its course (a window over at most one row per
    day), the expanded rows carry only numbers -- a hash aggregate -- and the
    title is joined back by (course, rank).
    """
    ranked = daily.withColumn("rank", F.row_number().over(Window.partitionBy("course_id").orderBy("last")))
    starts = ranked.drop("last", "course_title").withColumn(
        "start", F.explode(F.sequence(F.col("day") - (size_days - 1), F.col("day"))))
    windows = _add_up(starts, ["course_id", "start"], "rank")
    windows = (windows.join(ranked.select("course_id", "rank", "course_title"), on=["course_id", "rank"])
                      .withColumn("window_start", day_start(F.col("start")))
                      .withColumn("window_end", day_start(F.col("start") + size_days)))
    stats = _finish_stats(windows, ["window_start", "window_end"])
    return stats.select("course_id", "window_start", "window_end",
                        *[c for c in STAT_COLUMNS if c != "course_id"])


def hopping_rating_stats(df: DataFrame, size_days: int = WINDOW_DAYS) -> DataFrame:
    """Statistics per course and per window of ``size_days`` starting at every
    UTC midnight, by ``event_time``.

    Records are first summed per (course, day), so the expansion into windows
    works on the daily summary, never on the raw records.
    """
    return hopping_stats_of_days(daily_rating_sums(df), size_days)


def is_recent_on_arrival(created: Column, arrived: Column, days: int = RECENT_DAYS) -> Column:
    """``created`` is usable and at most ``days`` old at ``arrived``."""
    return is_usable_time(created) & (
        F.unix_micros(created) + F.lit(days * MICROS_PER_DAY) >= F.unix_micros(arrived))


def admit_recent(df: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    """First-copy-wins admission: per ``review_id``, the earliest record in log
    order that is at most ``days`` old on arrival.

    Whether a record qualifies depends only on the record, so the first
    qualifying copy per id is a ``min_by`` aggregate (combined per task before
    the shuffle), not a window over each id's history.
    """
    eligible = df.where(is_recent_on_arrival(F.col("created"), F.col("ingest_ts"), days))
    fields = [c for c in df.columns if c != "review_id"]
    first = eligible.groupBy("review_id").agg(
        F.min_by(F.struct(*fields), F.struct(*order_cols())).alias("__first"))
    return first.select("review_id", *[F.col(f"__first.{c}").alias(c) for c in fields])


def expire_and_retract(admitted: DataFrame, as_of: datetime, days: int = RECENT_DAYS) -> DataFrame:
    """One 'admit' row per admitted review and one 'retract' row, with the
    rating negated, for each review older than ``days`` at ``as_of``."""
    expired = F.unix_micros("created") + F.lit(days * MICROS_PER_DAY) < F.unix_micros(instant(as_of))
    kinds = F.when(expired, F.array(F.lit("admit"), F.lit("retract"))).otherwise(F.array(F.lit("admit")))
    out = admitted.withColumn("kind", F.explode(kinds))
    return out.withColumn(
        "rating", F.when(F.col("kind") == "retract", F.concat(F.lit("-"), F.col("rating")))
        .otherwise(F.col("rating")))


def trailing_rating_stats(admitted: DataFrame, as_of: datetime, days: int = RECENT_DAYS) -> DataFrame:
    """Exact trailing statistics at ``as_of``: admitted reviews count while at
    most ``days`` old; title and latest time cover every admitted review.

    Equivalent to summing each admitted review once and each of its
    retractions once, done as one conditional aggregate.
    """
    live = (F.unix_micros("created") + F.lit(days * MICROS_PER_DAY)
            >= F.unix_micros(instant(as_of))).cast("int")
    order_struct = F.struct(*order_cols())
    grouped = admitted.groupBy("course_id").agg(*_stat_aggs(
        live, F.when(live == 1, rating_value(F.col("rating"))).otherwise(F.lit(0.0)),
        F.col("rating"), F.col("course_title"), order_struct, F.col("created")))
    return _finish_stats(grouped)


__all__ = [
    "STAR_BUCKETS", "STAT_COLUMNS", "admit_recent", "assign_event_time", "current_window_stats",
    "drop_expired", "expire_and_retract", "hopping_rating_stats", "rating_stats",
    "review_records", "running_rating_stats", "signed_rating_stats", "trailing_rating_stats",
    "valid_reviews", "window_end_after", "with_route",
]
