"""Loads that continue from earlier loads, on small responses made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from gridwalk import jobs
from gridwalk.plans import loading
from gridwalk.sources.load_store import LoadStore
from tests.builders import at, iso
from tests.conftest import data_dir
from tests.test_landed_loads import LEDGER_SCHEMA, responses

LAP_KEY = ["session_key", "driver_number", "lap_number"]


def lap_record(driver, number):
    return {"driver_number": driver, "session_key": 1, "meeting_key": 5, "lap_number": number, "date_start": iso(number)}


def test_a_lap_waits_for_its_driver(spark, tmp_path):
    meetings = spark.createDataFrame([(5,)], "meeting_key bigint")
    sessions = spark.createDataFrame([(1, 5)], "session_key bigint, meeting_key bigint")
    ledger = spark.createDataFrame([], LEDGER_SCHEMA)
    store = LoadStore(spark, str(tmp_path))

    def load(*rows):
        plan = loading.load_landed(responses(spark, *rows), {"meetings": meetings, "sessions": sessions}, ledger, store, at(0))
        return {r.table_name: (r.inserted, r.duplicates, r.rejected) for r in plan.report.collect()}

    first = ("drivers", "session_key=1", [{"driver_number": 4, "session_key": 1, "meeting_key": 5}])
    laps = ("laps", "session_key=1", [lap_record(4, 1), lap_record(7, 1)])
    assert load(first, laps) == {"drivers": (1, 0, 0), "laps": (1, 0, 1)}
    assert load(first, laps) == {"laps": (0, 0, 1)}
    # The missing driver comes with a response to another request, for which nothing is logged.
    late = spark.createDataFrame([(7, 1, 5)], "driver_number int, session_key bigint, meeting_key bigint")
    store.write({"drivers": late})
    assert load(first, laps) == {"laps": (1, 0, 0)}
    assert load(first, laps) == {}
    assert sorted(r.driver_number for r in store.read("laps").collect()) == [4, 7]
    assert store.read_newest("quarantine").count() == 0 and store.read_newest("ledger").count() == 2


def test_a_load_that_stopped_is_not_read(spark, tmp_path):
    store = LoadStore(spark, str(tmp_path))
    assert store.read("laps") is None
    good = spark.range(3)
    store.write({"laps": good, "pit": good})
    broken = good.selectExpr("if(id = 2, raise_error('stopped'), id) as id")
    with pytest.raises(PySparkException):
        store.write({"laps": good, "pit": broken})
    assert (store.read("laps").count(), store.read("pit").count()) == (3, 3)
    store.write({"laps": good})
    assert store.read("laps").count() == 6 and store.read_newest("laps").count() == 3


def test_layout_by_session_keeps_rows_and_types(spark, tmp_path):
    laps = spark.read.parquet(f"{data_dir('odd')}/laps.parquet")
    written = LoadStore(spark, str(tmp_path)).write({"laps": laps}, by_session=("laps",))["laps"]
    assert written.schema == laps.schema
    assert written.exceptAll(laps).count() == laps.exceptAll(written).count() == 0


def test_key_check_reads_only_the_sessions_of_the_batch(spark, tmp_path):
    laps = spark.read.parquet(f"{data_dir('sf0.01')}/laps.parquet").where("session_key is not null")
    store = LoadStore(spark, str(tmp_path / "store"))
    store.write({"laps": laps}, by_session=("laps",))
    session = laps.first().session_key
    laps.where(f"session_key = {session}").write.parquet(f"{tmp_path}/batch")
    batch = spark.read.parquet(f"{tmp_path}/batch")
    # Every other session gets a file that can't be read: made up, to show which folders are.
    for folder in tmp_path.glob("store/laps/*/session_key=*"):
        if folder.name != f"session_key={session}":
            (folder / "part-broken.parquet").write_text("not a table")
    stored = loading.stored_keys_for(store.read("laps"), batch, LAP_KEY)
    assert stored.count() == batch.count() < laps.count()
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        store.read("laps").select("lap_number").collect()


def test_backfill_refreshes_every_listed_session(spark, tmp_path):
    folder = data_dir("sf0.01")
    target = str(tmp_path)
    first = jobs.pit_backfill(spark, folder, target=target).count()
    stored = spark.read.parquet(f"{folder}/ingestion_logs.parquet").agg({"last_ingested": "max"}).first()[0]
    listed = loading.backfilled_sessions(spark.read.parquet(f"{folder}/api_responses.parquet"),
                                         spark.read.parquet(f"{folder}/drivers.parquet")).count()
    fresh = LoadStore(spark, target).read_newest("ledger").where("table_name = 'pit'")
    assert first > 0 and fresh.where(fresh.last_ingested > stored).count() == listed > 0
    assert jobs.pit_backfill(spark, folder, target=target).count() == 0


def test_intervals_are_logged_driver_by_driver(spark, tmp_path):
    folder, target = data_dir("sf0.01"), str(tmp_path)
    rows = jobs.race_interval_load(spark, folder, target)
    drivers = rows.select("session_key", "driver_number").distinct()
    logged = LoadStore(spark, target).read("driver-ledger")
    assert drivers.exceptAll(logged.select("session_key", "driver_number")).count() == 0 < logged.count()
    assert jobs.race_interval_load(spark, folder, target).count() == 0


def test_incremental_load_twice_inserts_nothing(spark, tmp_path):
    folder, target = data_dir("odd"), str(tmp_path)
    assert sum(r.inserted for r in jobs.incremental_load(spark, folder, target).collect()) > 0
    assert sum(r.inserted for r in jobs.incremental_load(spark, folder, target).collect()) == 0
