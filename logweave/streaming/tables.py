"""Tables kept current from streams that may land in any order.

Each job stores what it takes in by the order of the log, not of arrival (see
:mod:`logweave.operators.latest_table`), so late files, other batch limits,
records delivered again and batches tried again all lead to the same table.
No state is held between batches besides the tables.

``job(spark, folder, work=None, files_per_trigger=None) -> DataFrame`` takes in
all that has landed and returns the table; with the same ``work`` it goes on
from there.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.hashing import hash_route
from ..functions.ratings import BUCKET_COLUMNS, STAR_BUCKETS, STAT_COLUMNS
from ..functions.times import at_least_epoch, instant, is_usable_time, utc_date
from ..operators import changelog as CL
from ..operators import pages as PG
from ..operators import posts as P
from ..operators import reviews as R
from ..operators import transactions as T
from ..operators.batch_table import BatchTable
from ..operators.deliveries import add_positions, undelivered
from ..operators.latest_table import LatestTable
from ..operators.reviews import with_route
from ..operators.running import Agg, running_aggregates
from ..session import run_folder
from ..sources.tables import LOG_ORDER, POSITION, stream_table
from .runner import run_available


#: Stands in for the wall clock.
AS_OF = datetime(2024, 4, 15, 12, 0, tzinfo=timezone.utc)


def take_in(stream: DataFrame, step: Callable[[DataFrame, int], None], work: str, name: str) -> None:
    """Run ``step(batch, batch_id)`` on all that has landed since the last run."""
    run_available(lambda: stream.writeStream.foreachBatch(step), f"{work}/checkpoint", name)


def result_table(spark: SparkSession, path: str, keys: list[str], rows: DataFrame) -> LatestTable:
    """A table of results by key, to be replaced by :func:`replace_rows`."""
    table = LatestTable(spark, path, keys, ["run"], deleted="deleted")
    table.create(rows.withColumns({"deleted": F.lit(False), "run": F.lit(0)}).schema)
    return table


def replace_rows(table: LatestTable, rows: DataFrame) -> None:
    """Upsert the rows that are new or have changed, and take out keys that are no longer there."""
    before = table.stored()
    run = (before.agg(F.max("run")).first()[0] or 0) + 1
    held = before.where("NOT deleted").drop("deleted", "run")
    changed = rows.exceptAll(held.select(*rows.columns)).withColumn("deleted", F.lit(False))
    gone = held.join(rows.select(*table.keys), table.keys, "left_anti").withColumn("deleted", F.lit(True))
    table.merge(changed.unionByName(gone).withColumn("run", F.lit(run)))
    table.clear()


# -- reviews -----------------------------------------------------------------

REVIEW_FIELDS = {
    "review_id": "review_id", "log_partition": "log_partition", "log_offset": "log_offset", "ingest_ts": "ingest_ts",
    "course_id": "course.id", "title": "title", "content": "content", "rating": "rating", "created": "created",
    "modified": "modified"}


def current_reviews_table(spark: SparkSession, folder: str, work: str | None = None,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Each review as its last record in log order has it, however late that record landed."""
    work = work or run_folder(spark, "current-reviews")
    feed = stream_table(spark, folder, "review_feed", files_per_trigger).select(
        *[F.col(source).alias(name) for name, source in REVIEW_FIELDS.items()])
    table = LatestTable(spark, f"{work}/reviews", ["review_id"], LOG_ORDER)
    table.create(feed.schema)
    take_in(feed, lambda batch, _: table.merge(batch), work, "current_reviews_table")
    table.compact()
    table.clear()
    return table.read().select(*REVIEW_FIELDS)


SPLIT_COUNTS = "batch_id bigint, valid_records bigint, fraud_records bigint"


def split_reviews(spark: SparkSession, folder: str, work: str, files_per_trigger: int | None) -> None:
    """Write each batch's new records by route to ``records``, and their numbers to ``counts``.

    What was delivered is noted last.  A batch that stopped before that finds
    the notes of the batch before it, and so the same new records.
    """
    records, counts, delivered = (BatchTable(spark, f"{work}/{name}") for name in ("records", "counts", "delivered"))

    def split(batch: DataFrame, batch_id: int) -> None:
        known = delivered.before(batch_id)
        records.write(with_route(undelivered(batch, known)), batch_id)
        written = spark.read.parquet(records.batches()[batch_id])
        per_route = written.agg(*(F.count_if(F.col("route") == route).alias(f"{route}_records") for route in ("valid", "fraud")))
        counts.write(per_route.where("valid_records + fraud_records > 0").select(
            F.lit(batch_id).cast("bigint").alias("batch_id"), "valid_records", "fraud_records"), batch_id)
        delivered.write(add_positions(known, written.select(*POSITION)), batch_id)

    take_in(stream_table(spark, folder, "review_feed", files_per_trigger), split, work, "review_split_counts")


def review_split_counts(spark: SparkSession, folder: str, work: str | None = None,
                        files_per_trigger: int | None = None) -> DataFrame:
    """How many new review records each micro-batch of the split sent to valid and to fraud.

    A record delivered again does not count again, and a batch without new records has no row.
    """
    work = work or run_folder(spark, "review-split")
    split_reviews(spark, folder, work, files_per_trigger)
    return BatchTable(spark, f"{work}/counts").read(SPLIT_COUNTS)


def keep_daily_sums(spark: SparkSession, folder: str, work: str, files_per_trigger: int | None, name: str,
                    as_of: datetime) -> DataFrame:
    """Sums of the valid reviews per course and day of their event time, kept current under ``work``.

    A review without a usable time has that of the last record before it in its
    log partition that has one, else ``as_of``.  That record may land later, so
    these reviews are stored as they are, in ``untimed``, and dated when read.
    ``times`` has the records that can come right before one of them: the last
    of each run of offsets with usable times.  All others are only in ``daily``.
    """
    daily, untimed, times, delivered = (BatchTable(spark, f"{work}/{part}") for part in ("daily", "untimed", "times", "delivered"))
    feed = stream_table(spark, folder, "review_feed", files_per_trigger).select(
        "review_id", *LOG_ORDER, F.col("course.id").alias("course_id"), F.col("course.title").alias("course_title"), "rating", "created")

    def add(batch: DataFrame, batch_id: int) -> None:
        known = delivered.before(batch_id)
        new = with_route(undelivered(batch, known)).withColumn("timed", is_usable_time(F.col("created"))).persist()
        try:
            valid, timed = new.where("route = 'valid'").drop("route"), new.where("timed").select(*POSITION, "created")
            daily.write(R.daily_rating_sums(valid.where("timed").withColumn("event_time", F.col("created"))), batch_id)
            untimed.write(valid.where("NOT timed").drop("timed"), batch_id)
            following = timed.select("log_partition", (F.col("log_offset") - 1).alias("log_offset"))
            times.write(timed.join(following, POSITION, "left_anti"), batch_id)
            delivered.write(add_positions(known, new.select(*POSITION)), batch_id)
        finally:
            new.unpersist()

    take_in(feed, add, work, name)
    undated, before = untimed.read(feed.schema), times.read(feed.select(*POSITION, "created").schema)
    dated = R.assign_event_time(undated.unionByName(before, allowMissingColumns=True), as_of).where("review_id IS NOT NULL")
    sums = R.daily_rating_sums(dated)
    return R.add_daily_sums(daily.read(sums.schema).unionByName(sums), ["course_id", "day"])


def course_stats_hopping_stream(spark: SparkSession, folder: str, work: str | None = None,
                                files_per_trigger: int | None = None, as_of: datetime = AS_OF) -> DataFrame:
    """Course statistics for every 91-day window, a window starting each day, kept current as reviews arrive.

    Only sums per course and day are stored; the windows are built from them when read.
    """
    work = work or run_folder(spark, "hopping-stream")
    return R.hopping_stats_of_days(keep_daily_sums(spark, folder, work, files_per_trigger, "course_stats_hopping_stream", as_of))


# -- posts -------------------------------------------------------------------

def _feed_entries(feed: DataFrame) -> DataFrame:
    """Feed records as index rows: posts by id, deletion notices by the id they delete, others with a reason."""
    parsed = P.parse_posts(feed)
    notice, id_str = F.try_variant_get("__v", "$.StatusId", "string"), F.try_variant_get("__v", "$.id_str", "string")
    readable = F.col("kind") != "unreadable"
    return parsed.select(
        *LOG_ORDER, "value", F.when(readable, F.coalesce(notice, id_str)).alias("doc_id"),
        F.coalesce(readable & notice.isNotNull(), F.lit(False)).alias("deleted"),
        F.when(~readable, "malformed_json").when(notice.isNull() & id_str.isNull(), "missing_id_str").alias("reason"))


def post_index_stream(spark: SparkSession, folder: str, work: str | None = None,
                      files_per_trigger: int | None = None) -> DataFrame:
    """The post index, kept current from the feed: doc_id (the post's id_str) and source (its JSON).

    The last record of a post in log order holds.  A deletion notice takes its
    post out for good, also when it comes before the post.  Records that are
    neither go to ``quarantine`` with a reason.  ``progress``, the offset reached
    in each log partition, is written after the index.
    """
    work = work or run_folder(spark, "post-index")
    index = LatestTable(spark, f"{work}/documents", ["doc_id"], ["deleted", *LOG_ORDER], deleted="deleted")
    quarantine = LatestTable(spark, f"{work}/quarantine", POSITION, ["ingest_ts"])
    progress = LatestTable(spark, f"{work}/progress", ["log_partition"], ["log_offset"])

    def documents(entries: DataFrame) -> DataFrame:
        return entries.where("reason IS NULL").select(
            "doc_id", "deleted", *LOG_ORDER, F.when(~F.col("deleted"), F.col("value")).alias("source"))

    feed = stream_table(spark, folder, "post_feed", files_per_trigger)
    index.create(documents(_feed_entries(feed)).schema)

    def load(batch: DataFrame, _: int) -> None:
        entries = _feed_entries(batch).persist()
        try:
            index.merge(documents(entries))
            quarantine.merge(entries.where("reason IS NOT NULL").select(*LOG_ORDER, "value", "reason"))
            progress.merge(entries.select("log_partition", "log_offset", "ingest_ts"))
        finally:
            entries.unpersist()

    take_in(feed, load, work, "post_index_stream")
    for table in (index, quarantine, progress):
        table.clear()
    return index.read().select("doc_id", "source")


# -- landed review pages -----------------------------------------------------

#: The latest fetch of a review holds, then the lowest page, the lowest course and the first in the page.
BEST_ELEMENT = ["fetched_at", "page_down", "course_down", "pos_down"]
#: The 91 days that count as recent.
RECENT = (datetime(2024, 1, 16, tzinfo=timezone.utc), datetime(2024, 4, 16, tzinfo=timezone.utc))
BACKFILL_COLUMNS = [c for c in STAT_COLUMNS if c != "course_title"]


def _stats(reviews: DataFrame) -> DataFrame:
    stars = [F.count_if(F.col("rating").isin(*map(float, STAR_BUCKETS[c]))).alias(c) for c in BUCKET_COLUMNS]
    sums = reviews.groupBy("course_id").agg(
        F.count("*").alias("count_reviews"), F.sum("rating").alias("sum_rating"), *stars,
        at_least_epoch(F.max("created")).alias("last_review_time"))
    return sums.withColumn("average_rating", F.col("sum_rating") / F.col("count_reviews")).select(*BACKFILL_COLUMNS)


def review_backfill_run(spark: SparkSession, folder: str, work: str | None = None,
                        files_per_trigger: int | None = None,
                        recent: tuple[datetime, datetime] = RECENT) -> DataFrame:
    """Landed review pages to course statistics, all-time and recent (``created`` from the first to before the second time).

    1. Each batch of pages goes into tables of the ``valid`` and the ``fraud``
       reviews, keyed by id, and what can't be read into ``quarantine`` with a
       reason.  A better version of a review replaces the one before it.
    2. Then the statistics are taken from the valid reviews that hold now and
       upserted by course.  Finding what a replaced review had counted for would
       read the table of reviews as well, so they are summed afresh.

    A run that stopped in between is completed by the next.
    """
    work = work or run_folder(spark, "review-backfill")
    reviews = {route: LatestTable(spark, f"{work}/{route}", ["review_id"], BEST_ELEMENT) for route in ("valid", "fraud")}
    quarantine = LatestTable(spark, f"{work}/quarantine", ["course_id", "page", "fetched_at", "pos"], ["reason"])

    def typed(elements: DataFrame) -> DataFrame:
        return elements.where("reason IS NULL").drop("reason", "element").withColumns(
            {"page_down": -F.col("page"), "course_down": -F.col("course_id"), "pos_down": -F.col("pos")})

    pages = stream_table(spark, folder, "review_pages", files_per_trigger)
    for table in reviews.values():
        table.create(typed(PG.page_elements(pages)).schema)

    def land(batch: DataFrame, _: int) -> None:
        elements = PG.page_elements(batch).persist()
        try:
            found = typed(elements)
            for route, table in reviews.items():
                table.merge(found.where(hash_route(F.col("review_id")) == route))
            quarantine.merge(elements.where("reason IS NOT NULL").select(
                "course_id", "page", "fetched_at", "pos", "reason", "element"))
        finally:
            elements.unpersist()

    take_in(pages, land, work, "review_backfill_run")
    for table in (*reviews.values(), quarantine):
        table.clear()

    valid, scoped = reviews["valid"].read(), []
    begin, end = map(instant, recent)
    for scope, rows in (("all_time", valid), ("recent", valid.where((F.col("created") >= begin) & (F.col("created") < end)))):
        stats = _stats(rows)
        table = result_table(spark, f"{work}/{scope}", ["course_id"], stats)
        replace_rows(table, stats)
        scoped.append(table.read().select(F.lit(scope).alias("scope"), *BACKFILL_COLUMNS))
    return scoped[0].unionByName(scoped[1])


# -- accounts ----------------------------------------------------------------

DAILY = "key string, day date, transactions bigint, amount bigint"


def account_daily_statements(spark: SparkSession, folder: str, work: str | None = None,
                             files_per_trigger: int | None = None) -> DataFrame:
    """Per account and UTC day with transactions: opening balance, their number and sum, closing balance.

    Each batch adds its new transactions, summed by account and day, to
    ``daily``; a record delivered again adds nothing.  Statements follow from
    these sums, so a late transaction restates its day and all later ones.
    Records that can't be counted go to ``quarantine`` with a reason.
    """
    work = work or run_folder(spark, "account-statements")
    daily, quarantine, delivered = (BatchTable(spark, f"{work}/{name}") for name in ("daily", "quarantine", "delivered"))

    def add(batch: DataFrame, batch_id: int) -> None:
        known = delivered.before(batch_id)
        parsed = T.parse_transactions(undelivered(batch, known)).persist()
        try:
            daily.write(T.usable(parsed).groupBy("key", utc_date(F.col("time")).alias("day")).agg(
                F.count("*").alias("transactions"), F.sum("amount").alias("amount")), batch_id)
            quarantine.write(T.quarantined(parsed).select(*POSITION, "key", "value", "reason"), batch_id)
            delivered.write(add_positions(known, parsed.select(*POSITION)), batch_id)
        finally:
            parsed.unpersist()

    take_in(stream_table(spark, folder, "txn_log", files_per_trigger), add, work, "account_daily_statements")
    days = daily.read(DAILY).groupBy("key", "day").agg(*(F.sum(c).alias(c) for c in ("transactions", "amount")))
    so_far = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # a row for each day, not each record
    closing = F.sum("amount").over(so_far)
    statements = days.select("key", "day", "transactions", "amount", (closing - F.col("amount")).alias("opening_balance"), closing.alias("closing_balance"))
    table = result_table(spark, f"{work}/statements", ["key", "day"], statements)
    replace_rows(table, statements)
    return table.read().select(*statements.columns)


# -- profiles ----------------------------------------------------------------

#: Changes of a user that are put in order in one task.
SEQ_SLICE = 1 << 16


def profile_ranges(changes: DataFrame) -> DataFrame:
    """Each profile with the stretch of the changelog in which it held; a deletion only ends the one before.

    ``changes``: user_key, seq, ingest_ts and value, a row for each seq.
    """
    newest_first = -F.col("seq")
    following = Agg("next", "last", F.struct("seq", "ingest_ts"))
    ranges = running_aggregates(changes, ["user_key"], [newest_first], -F.floor(F.col("seq") / SEQ_SLICE), [following], include_current=False)
    return ranges.where("value IS NOT NULL").select(
        "user_key", F.col("seq").alias("valid_from_seq"), F.col("next.seq").alias("valid_to_seq"),
        F.col("ingest_ts").alias("valid_from"), F.col("next.ingest_ts").alias("valid_to"), F.col("value").alias("profile"))


def _keep_changes(spark: SparkSession, folder: str, work: str, files_per_trigger: int | None, name: str) -> DataFrame:
    """All profile changes that have landed, in a table under ``work``."""
    log = stream_table(spark, folder, "profile_changes", files_per_trigger).select("user_key", "seq", "ingest_ts", "value")
    changes = LatestTable(spark, f"{work}/changes", ["user_key", "seq"], ["ingest_ts"])
    changes.create(log.schema)
    take_in(log, lambda batch, _: changes.merge(batch), work, name)
    changes.clear()
    return changes.read()


def profile_history_table(spark: SparkSession, folder: str, work: str | None = None,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Every profile a user had, with the changes (and their times) that began and ended it.

    Changes may land in any order: one that lands late ends the range it falls
    in, and has the rest of it.  ``history`` takes the rows that differ.
    """
    work = work or run_folder(spark, "profile-history")
    ranges = profile_ranges(_keep_changes(spark, folder, work, files_per_trigger, "profile_history_table"))
    table = result_table(spark, f"{work}/history", ["user_key", "valid_from_seq"], ranges)
    replace_rows(table, ranges)
    return table.read().select(*ranges.columns)


def enrich_purchases_as_of_stream(spark: SparkSession, folder: str, work: str | None = None,
                                  files_per_trigger: int | None = None) -> DataFrame:
    """Purchases with the profile current at each purchase, by the common order ``seq`` of both streams.

    Purchases and profile changes may land in any order: a purchase that comes
    late gets the profile of its time, and a change that comes late corrects the
    purchases after it.  ``enriched`` takes the rows that differ.
    """
    work = work or run_folder(spark, "as-of-stream")
    changes = _keep_changes(spark, folder, f"{work}/profiles", files_per_trigger, "purchase_profiles")
    log = stream_table(spark, folder, "purchases", files_per_trigger).select("seq", "user_key", F.col("value").alias("purchase"))
    purchases = LatestTable(spark, f"{work}/purchases", ["seq"], ["user_key"])
    purchases.create(log.schema)
    take_in(log, lambda batch, _: purchases.merge(batch), work, "enrich_purchases_as_of_stream")
    purchases.clear()
    enriched = CL.enrich_as_of(purchases.read(), changes, "user_key", "seq", "value").select(
        "seq", "user_key", "purchase", "profile", F.col("profile").isNotNull().alias("matched"))
    table = result_table(spark, f"{work}/enriched", ["seq"], enriched)
    replace_rows(table, enriched)
    return table.read().select(*enriched.columns)
