"""Plan shape (pushdown, pruning, no Python on hot paths) and the segmented scan and fold."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from logweave.operators.fold import fold_by_key
from logweave.operators.running import Agg, running_aggregates
from logweave.plans import reviews, transactions


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_statistics_plan_prunes_columns_and_stays_in_the_jvm(spark, small):
    plan = _plan(reviews.course_stats_all_time(spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "content" not in scan and "user" not in scan.split("ReadSchema")[1]


def test_replay_pushes_filters_to_the_scan(spark, small):
    plan = _plan(transactions.replay_partition_range(spark, small))
    assert "PushedFilters: [IsNotNull(log_partition), IsNotNull(log_offset), EqualTo(log_partition,0)" in plan
    assert "TakeOrderedAndProject" in plan


def test_current_window_does_not_expand_rows(spark, small):
    plan = _plan(reviews.course_stats_recent_window(spark, small))
    assert "Expand" not in plan


def test_running_values_do_not_depend_on_slices(spark):
    rng = random.Random(7)
    # One key holds most rows; values include nulls.
    rows = [(("hot" if rng.random() < 0.6 else f"k{rng.randrange(5)}"), i,
             None if rng.random() < 0.2 else rng.randrange(100)) for i in range(400)]
    df = spark.createDataFrame(rows, "k string, o long, v long")
    w = Window.partitionBy("k").orderBy("o").rowsBetween(Window.unboundedPreceding, 0)
    expected = df.select("k", "o", F.sum(F.coalesce("v", F.lit(0))).over(w).alias("s"),
                         F.max("v").over(w).alias("m"), F.last("v", True).over(w).alias("l"))
    aggs = [Agg("s", "sum", F.col("v")), Agg("m", "max", F.col("v")), Agg("l", "last", F.col("v"))]
    for width in (1, 7, 1000):
        got = running_aggregates(df, ["k"], [F.col("o")], F.floor(F.col("o") / width), aggs)
        assert sorted(got.select("k", "o", "s", "m", "l").collect()) == sorted(expected.collect())


def test_fold_carries_state_across_arrow_batches(spark, small):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        folded = transactions.fold_transactions_by_key(spark, small)
        expected = transactions.account_balances(spark, small)
        assert sorted(map(tuple, folded.collect())) == sorted(map(tuple, expected.collect()))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_fold_can_emit_each_step(spark):
    df = spark.createDataFrame([("a", 1, 5), ("a", 2, 7), ("b", 1, 1)], "k string, o long, x long")
    out = fold_by_key(df, "k", ["o"], init=lambda: 0, step=lambda s, r: s + r.x,
                      finish=lambda k, s: {"k": k, "total": s}, schema="k string, total long",
                      emit_each=True)
    assert sorted(map(tuple, out.collect())) == [("a", 5), ("a", 12), ("b", 1)]
