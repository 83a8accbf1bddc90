"""Account transactions: parsing with quarantine, balances and their changelog.

A transaction record has an account ``key`` and a JSON ``value`` with
``amount`` (an integer, or integer text) and ``time`` (ISO-8601 with ``Z`` or
an offset).  Records that cannot be read are kept aside with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import jsonpaths as J
from ..functions.times import at_least_epoch, iso_millis_text, parse_iso
from .running import Agg, running_aggregates

OFFSET_SLICE = 1 << 16


def parse_transactions(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Add ``amount`` (long), ``time`` (timestamp) and ``reason``.

    ``reason`` is null for a usable record, else one of ``null_key``,
    ``unreadable_json``, ``bad_amount`` or ``bad_time``.
    """
    parsed = F.col("__v")
    typed = (df.withColumn("__v", J.parse(F.col(value)))
               .withColumn("amount", J.integral(parsed, "$.amount"))
               .withColumn("time", parse_iso(J.get(parsed, "$.time", "string"))))
    reason = (F.when(F.col(key).isNull(), F.lit("null_key"))
              .when(~J.is_object(F.col(value), parsed), F.lit("unreadable_json"))
              .when(F.col("amount").isNull(), F.lit("bad_amount"))
              .when(F.col("time").isNull(), F.lit("bad_time")))
    return typed.withColumn("reason", reason).drop("__v")


def usable(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull())


def quarantined(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull())


def account_balance(txns: DataFrame, key: str = "key") -> DataFrame:
    """Per account: number of transactions, their sum and the latest time
    (never before the epoch).  Partial aggregates are combined per task
    before the shuffle, so a busy account adds one row per task."""
    return txns.groupBy(key).agg(
        F.count(F.lit(1)).alias("count"),
        F.sum("amount").cast("long").alias("balance"),
        at_least_epoch(F.max("time")).alias("time"))


def running_balance(txns: DataFrame, key: str = "key",
                    order: list[Column] | None = None, slice_rows: int = OFFSET_SLICE) -> DataFrame:
    """The account's count, balance and latest time right after each transaction.

    An earlier time leaves the latest time unchanged.  Split by (account,
    offset range) so a busy account spreads over many tasks.
    """
    order = order or [F.col("log_offset"), F.col("log_partition")]
    bucket = F.floor(F.col("log_offset") / F.lit(slice_rows)).cast("long")
    run = running_aggregates(txns, [key], order, bucket, [
        Agg("count", "sum", F.lit(1).cast("long")),
        Agg("balance", "sum", F.col("amount")),
        Agg("__latest", "max", F.col("time")),
    ])
    return (run.withColumn("time", at_least_epoch(F.col("__latest"))).drop("__latest")
               .withColumn("balance", F.col("balance").cast("long")))


def balance_records(balances: DataFrame, partitions: int = 3, key: str = "key") -> DataFrame:
    """Balances as keyed log records: ``value`` is JSON with count, balance
    and the time as ISO-8601 UTC text; ``partition`` depends on the key only."""
    value = F.to_json(F.struct(F.col("count"), F.col("balance"),
                               iso_millis_text(F.col("time")).alias("time")))
    return balances.select(
        F.col(key).alias("key"), value.alias("value"),
        F.pmod(F.xxhash64(F.col(key)), F.lit(partitions)).cast("int").alias("partition"))
