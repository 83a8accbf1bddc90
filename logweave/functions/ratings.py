"""Rating expressions for course statistics.

Ratings arrive as text.  Sums use the trimmed text read as a number; the
star buckets match the exact text, so a text such as ``5`` or `` 4.5``
joins the count and the sum but no bucket.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact rating texts of each star bucket, from zero stars to five.
STAR_BUCKETS = {
    "count_zero_star": ("0.5",),
    "count_one_star": ("1.0", "1.5"),
    "count_two_stars": ("2.0", "2.5"),
    "count_three_stars": ("3.0", "3.5"),
    "count_four_stars": ("4.0", "4.5"),
    "count_five_stars": ("5.0",),
}

# Output column order of a course statistic row.
STAT_COLUMNS = [
    "course_id", "course_title", "average_rating", "count_reviews",
    "count_five_stars", "count_four_stars", "count_three_stars",
    "count_two_stars", "count_one_star", "count_zero_star",
    "last_review_time", "sum_rating",
]

BUCKET_COLUMNS = [c for c in STAT_COLUMNS if c.startswith("count_") and c != "count_reviews"]


def rating_value(rating: Column) -> Column:
    """The trimmed rating text as a double (null when it is not a number)."""
    return F.trim(rating).try_cast("double")


def is_retraction(rating: Column) -> Column:
    """A rating text with a leading minus sign retracts an earlier review."""
    return F.trim(rating).startswith("-")


def unsigned_text(rating: Column) -> Column:
    """The rating text without a leading minus sign (used for bucket lookup)."""
    stripped = F.ltrim(rating)
    return F.when(is_retraction(rating),
                  stripped.substr(F.lit(2), F.length(stripped))).otherwise(rating)


def bucket_flag(rating: Column, column: str) -> Column:
    """1 when ``rating`` is one of the exact texts of bucket ``column``, else 0."""
    return F.when(rating.isin(*STAR_BUCKETS[column]), F.lit(1)).otherwise(F.lit(0))
