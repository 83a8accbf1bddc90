"""Jobs that set unreadable records aside write them with a reason."""

from __future__ import annotations

import os

import pytest

from logweave.plans import transactions


@pytest.mark.parametrize("job, quarantined", [
    (transactions.account_balances, transactions.quarantined_transactions),
])
def test_job_writes_its_quarantine(spark, tmp_path, job, quarantined):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    assert job(spark, folder, quarantine=str(tmp_path / "quarantine")).count() > 0
    written = spark.read.parquet(str(tmp_path / "quarantine"))
    expected = quarantined(spark, folder)
    assert written.where("reason IS NOT NULL").count() == expected.count() > 0
    assert written.exceptAll(expected).isEmpty()
