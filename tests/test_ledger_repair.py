"""Ledger entries whose rows are missing are reopened; all others stay."""

from __future__ import annotations

from gridwalk import jobs
from gridwalk.plans.ledger_repair import LEDGER_KEY
from tests.conftest import data_dir


def test_written_ledger_lacks_only_the_reopened_entries(spark, tmp_path):
    folder, out = data_dir("sf0.01"), str(tmp_path / "ledger")
    reopened = {tuple(r) for r in jobs.repair_ledger(spark, folder, out).select(*LEDGER_KEY).collect()}
    before = {tuple(r) for r in spark.read.parquet(f"{folder}/ingestion_logs.parquet").select(*LEDGER_KEY).collect()}
    after = {tuple(r) for r in spark.read.parquet(out).select(*LEDGER_KEY).collect()}
    assert reopened and reopened < before
    assert after == before - reopened
