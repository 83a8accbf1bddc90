"""Social post feed: typed statuses, deletion notices, filters and indexing.

A feed value is a post JSON (``id``, ``id_str``, ``created_at``, ``text``,
``lang``, ``is_retweet``, ``user{id, followers_count, friends_count}``) or a
deletion notice (``StatusId``, ``UserId``).  The JSON is parsed once into a
variant; counts given as integer text count as integers, and unreadable
values never stop a job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import jsonpaths as J
from ..functions.text import unicode_word_tokens
from ..functions.times import parse_post_time, utc_date
from ..sources.tables import LOG_ORDER

# Terms tracked by the keyword filter.
TRACKED_TERMS = ("programming", "java", "scala")


# 'Wed Jan 10 10:00:00 +0000 2024'
POST_TIME_FORM = r"^[A-Z][a-z]{2} [A-Z][a-z]{2} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}$"


def parse_posts(df: DataFrame, value: str = "value") -> DataFrame:
    """Add the parsed variant ``__v`` and a ``kind``: status, deletion or unreadable."""
    parsed = F.col("__v")
    is_obj = J.is_object(F.col(value), parsed)
    kind = (F.when(~is_obj, F.lit("unreadable"))
            .when(J.get(parsed, "$.id", "bigint").isNotNull(), F.lit("status"))
            .when(J.present(parsed, "$.StatusId"), F.lit("deletion"))
            .otherwise(F.lit("other")))
    return df.withColumn("__v", J.parse(F.col(value))).withColumn("kind", kind)


def status_fields(parsed: Column) -> dict[str, Column]:
    """Typed status fields read from the parsed post, by output name."""
    return {
        "id": J.get(parsed, "$.id", "bigint"),
        "id_str": J.get(parsed, "$.id_str", "string"),
        "created_at": parse_post_time(J.get(parsed, "$.created_at", "string")),
        "text": J.get(parsed, "$.text", "string"),
        "lang": J.get(parsed, "$.lang", "string"),
        "is_retweet": J.get(parsed, "$.is_retweet", "boolean"),
        "user_id": J.integral(parsed, "$.user.id"),
        "followers_count": J.integral(parsed, "$.user.followers_count"),
        "friends_count": J.integral(parsed, "$.user.friends_count"),
        "has_user": J.present(parsed, "$.user"),
    }


def latest_statuses(parsed: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """One typed row per status id, from its last record in log order.

    ``fields`` names the status fields to keep (all when omitted); only they
    travel through the aggregate, since Spark does not prune the fields of a
    struct built inside an aggregate.
    """
    typed = status_fields(F.col("__v"))
    kept = [name for name in typed if name != "id" and (fields is None or name in fields)]
    statuses = parsed.where(F.col("kind") == "status").select(
        *LOG_ORDER, typed["id"].alias("id"), *[typed[name].alias(name) for name in kept])
    last = statuses.groupBy("id").agg(
        F.max_by(F.struct(*kept), F.struct(*LOG_ORDER)).alias("__last"))
    return last.select("id", *[F.col(f"__last.{c}").alias(c) for c in kept])


def hashtag_counts(parsed: DataFrame) -> DataFrame:
    """Posts and authors of each hashtag by UTC day of ``created_at``.

    A post counts as its last record in log order has it, once for each of its
    hashtags in lower case; posts with a deletion notice don't.
    """
    v = F.col("__v")
    notice, id_str = J.get(v, "$.StatusId", "string"), J.get(v, "$.id_str", "string")
    entries = parsed.where(F.col("kind") != "unreadable").select(
        *LOG_ORDER, F.coalesce(notice, id_str).alias("doc_id"), notice.isNotNull().alias("deleted"),
        J.get(v, "$.created_at", "string").alias("written"), J.get(v, "$.user.id", "string").alias("author"),
        J.get(v, "$.entities.hashtags", "array<string>").alias("tags")).where("doc_id IS NOT NULL")
    # A deletion outranks every record, wherever it stands in the log.
    last = entries.groupBy("doc_id").agg(F.max_by(
        F.struct("deleted", "written", "author", "tags"), F.struct("deleted", *LOG_ORDER)).alias("p")).select("p.*").where("NOT deleted")
    day = F.when(F.col("written").rlike(POST_TIME_FORM), utc_date(parse_post_time(F.col("written"))))
    tags = F.array_distinct(F.transform("tags", lambda t: F.lower(t)))
    each = last.select(day.alias("day"), "author", F.explode(tags).alias("hashtag")).where("day IS NOT NULL AND hashtag != ''")
    return each.groupBy("day", "hashtag").agg(F.count("*").alias("posts"), F.count_distinct("author").alias("authors"))


def deletion_notices(parsed: DataFrame) -> DataFrame:
    v = F.col("__v")
    return parsed.where(F.col("kind") == "deletion").select(
        "log_partition", "log_offset",
        J.integral(v, "$.StatusId").alias("status_id"), J.integral(v, "$.UserId").alias("user_id"))


def unreadable(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("kind") == "unreadable").select(
        "log_partition", "log_offset", "value", F.lit("malformed_json").alias("reason"))


def followers_over(df: DataFrame, minimum: int = 10_000, value: str = "value") -> DataFrame:
    """Records whose ``user.followers_count`` is strictly over ``minimum``.

    A missing path or unreadable JSON counts as 0; the payload is unchanged.
    """
    count = F.coalesce(J.integral(J.parse(F.col(value)), "$.user.followers_count"), F.lit(0))
    return df.where(count > minimum)


def matching_terms(text: Column, terms=TRACKED_TERMS) -> Column:
    """Sorted distinct tracked terms among the text's letter/digit runs, any case."""
    wanted = F.array(*[F.lit(t.lower()) for t in terms])
    return F.array_sort(F.array_distinct(F.array_intersect(unicode_word_tokens(text), wanted)))


def index_status(parsed: DataFrame) -> DataFrame:
    """Records that can be indexed (``status`` 'ok') and those that cannot, with a reason."""
    id_str = J.get(F.col("__v"), "$.id_str", "string")
    reason = (F.when(F.col("kind") == "unreadable", F.lit("malformed_json"))
              .when(id_str.isNull(), F.lit("missing_id_str")))
    return parsed.withColumn("doc_id", id_str).withColumn("reason", reason).withColumn(
        "status", F.when(reason.isNull(), F.lit("ok")).otherwise(F.lit("quarantined")))
