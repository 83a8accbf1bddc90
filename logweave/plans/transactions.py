"""Account transaction jobs over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import transactions as T
from ..operators.fold import fold_by_key
from ..session import run_folder
from ..sources.logs import replay_range, write_records
from ..sources.tables import log_records, read_table

def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return T.parse_transactions(log_records(read_table(spark, folder, "txn_log")))


def account_balances(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Per account: transactions counted, balance and latest transaction time.

    Transactions that cannot be counted are written to the new folder
    ``quarantine`` with the reason; by default it lies among the run's own folders.
    """
    quarantine = quarantine or f"{run_folder(spark, 'account-balances')}/quarantine"
    quarantined_transactions(spark, folder).write.parquet(quarantine)
    return T.account_balance(T.usable(_parsed(spark, folder)))


def quarantined_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions that cannot be counted, with the reason."""
    bad = T.quarantined(_parsed(spark, folder))
    return bad.select("log_partition", "log_offset", "key", "value", "reason")


def balance_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """The account's count, balance and latest time right after each transaction."""
    run = T.running_balance(T.usable(_parsed(spark, folder)))
    return run.select("key", "log_partition", "log_offset", "count", "balance", "time")


def publish_balances(spark: SparkSession, folder: str, partitions: int = 3) -> DataFrame:
    """Write each account's balance as a keyed JSON record into a folder laid
    out by partition (equal keys in one partition) and return what was written."""
    records = T.balance_records(T.account_balance(T.usable(_parsed(spark, folder))), partitions)
    out = f"{run_folder(spark, 'balances-topic')}/records"
    write_records(records, out, "key", "value", partitions)
    return spark.read.parquet(out).select("key", "value", F.col("partition").cast("int"))


def replay_partition_range(spark: SparkSession, folder: str, partition: int = 0,
                           start: int = 15, n: int = 5) -> DataFrame:
    """The first ``n`` records of ``partition`` at or after offset ``start``."""
    records = log_records(read_table(spark, folder, "txn_log"))
    return replay_range(records, partition, start, n).select("log_offset", "key", "value")


def _balance_step(state, row):
    count, balance, latest = state
    return count + 1, balance + int(row.amount), max(latest, int(row.time_us))


def _balance_finish(key, state):
    count, balance, latest = state
    return {"key": key, "count": count, "balance": balance, "time_us": latest}


def fold_transactions_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """A Python fold over each account's transactions in offset order.

    The fold here recomputes the balance (count, sum, latest time), which
    makes it checkable against the built-in aggregate; any other
    order-dependent ``step`` plugs in the same way.
    """
    # Times enter the fold as epoch microseconds; starting the latest time at
    # 0 keeps it at or after the epoch.
    txns = T.usable(_parsed(spark, folder)).select(
        "key", "log_offset", "log_partition", "amount", F.unix_micros("time").alias("time_us"))
    folded = fold_by_key(
        txns, "key", ["log_offset", "log_partition"],
        init=lambda: (0, 0, 0), step=_balance_step, finish=_balance_finish,
        schema="key string, count long, balance long, time_us long")
    return folded.select("key", "count", "balance", F.timestamp_micros("time_us").alias("time"))
