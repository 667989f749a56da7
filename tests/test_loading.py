"""Loads applied to a scratch copy of the stored tables, then rerun."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from gridwalk.plans import loading
from gridwalk.sources.load_store import LoadStore
from gridwalk.sources.tables import read_table
from tests.conftest import data_dir

ENDPOINT_TABLES = [("meetings", "meetings"), ("sessions", "sessions"), ("drivers", "drivers"),
                   ("laps", "laps"), ("pit", "pit"), ("stints", "stints"),
                   ("position", "positions")]


def stored(spark, folder):
    out = {}
    for endpoint, table in ENDPOINT_TABLES + [("race_control", "race_control")]:
        path = os.path.join(folder, table)
        if os.path.exists(path):
            out[endpoint] = spark.read.parquet(path)
    return out


@pytest.fixture(scope="module")
def store(spark, scratch):
    src = data_dir("odd")
    folder = os.path.join(scratch, "store")
    for _, table in ENDPOINT_TABLES:
        read_table(spark, src, table).write.parquet(os.path.join(folder, table))
    read_table(spark, src, "ingestion_logs").write.parquet(os.path.join(folder, "ledger-0"))
    return src, folder


def test_load_then_rerun_adds_nothing(spark, store):
    src, folder = store
    api = read_table(spark, src, "api_responses")
    ledger0 = spark.read.parquet(os.path.join(folder, "ledger-0"))
    before = {t: spark.read.parquet(os.path.join(folder, t)).count() for _, t in ENDPOINT_TABLES}
    plan = loading.incremental_load(api, stored(spark, folder), ledger0)
    report = plan.report.collect()
    assert all(r.records == r.inserted + r.duplicates + r.rejected for r in report)
    inserted = {}
    for r in report:
        inserted[r.table_name] = inserted.get(r.table_name, 0) + r.inserted
    at = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    loading.apply_load(plan, folder, os.path.join(folder, "quarantine"), ledger0,
                       os.path.join(folder, "ledger-1"), at)
    after = {t: spark.read.parquet(os.path.join(folder, t)).count() for _, t in ENDPOINT_TABLES}
    for endpoint, table in ENDPOINT_TABLES:
        assert after[table] - before[table] == inserted.get(endpoint, 0), endpoint

    rejects = spark.read.parquet(os.path.join(folder, "quarantine"))
    assert {r.reason for r in rejects.collect()} <= {"null_key", "missing_parent"}
    ledger1 = spark.read.parquet(os.path.join(folder, "ledger-1"))
    assert ledger1.where(F.col("last_ingested") == F.lit(at)).count() > 0
    assert ledger0.count() == read_table(spark, src, "ingestion_logs").count()

    again = loading.incremental_load(api, stored(spark, folder), ledger1)
    assert sum(r.inserted for r in again.report.collect()) == 0
    loading.apply_load(again, folder, os.path.join(folder, "quarantine"), ledger1,
                       os.path.join(folder, "ledger-2"), at)
    assert {t: spark.read.parquet(os.path.join(folder, t)).count()
            for _, t in ENDPOINT_TABLES} == after


def test_record_with_unknown_parent_is_rejected(spark):
    # Made-up landed responses for the test: one pit stop of a car that is
    # not in the roster, one with no date.
    body = ('[{"driver_number": 99, "session_key": 1, "meeting_key": 5, '
            '"date": "2024-01-01T10:00:00+00:00", "pit_duration": 22.1, "lap_number": 3},'
            ' {"driver_number": 1, "session_key": 1, "meeting_key": 5, "date": null,'
            ' "pit_duration": 22.1, "lap_number": 3},'
            ' {"driver_number": 1, "session_key": 1, "meeting_key": 5, '
            '"date": "2024-01-01T10:00:00+00:00", "pit_duration": 23.4, "lap_number": 3}]')
    t = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    api = spark.createDataFrame([(1, "pit", "session_key=1", t, 200, body)],
                                "response_id bigint, endpoint string, request_query string, "
                                "fetched_at timestamp, http_status int, body string")
    sessions = spark.createDataFrame([(1, 5)], "session_key bigint, meeting_key bigint")
    drivers = spark.createDataFrame([(1, 1, 5)],
                                    "session_key bigint, driver_number int, meeting_key bigint")
    meetings = spark.createDataFrame([(5,)], "meeting_key bigint")
    ledger = spark.createDataFrame([], "meeting_key bigint, session_key bigint, table_name string, "
                                       "last_ingested timestamp")
    plan = loading.incremental_load(api, {"meetings": meetings, "sessions": sessions,
                                          "drivers": drivers}, ledger)
    (row,) = plan.report.collect()
    assert (row.table_name, row.records, row.inserted, row.rejected) == ("pit", 3, 1, 2)
    reasons = sorted((r.ordinal, r.reason) for r in plan.rejects.collect())
    assert reasons == [(1, "missing_parent"), (2, "null_key")]
    assert plan.loaded.collect()[0].table_name == "pit"


def test_insert_new_rows_twice_adds_nothing(spark, scratch):
    src = data_dir("sf0.01")
    target = os.path.join(scratch, "laps-store")
    read_table(spark, src, "laps").write.parquet(target)
    api = read_table(spark, src, "api_responses")
    key = ["session_key", "driver_number", "lap_number"]
    first = loading.insert_new_rows(api, spark.read.parquet(target))
    n_new = first.count()
    appended = loading.append_new_rows(first, target, key).count()
    assert appended == n_new > 0
    second = loading.insert_new_rows(api, spark.read.parquet(target))
    assert second.count() == 0


def test_features_append_twice_adds_nothing(spark, scratch):
    from gridwalk import jobs
    from gridwalk.plans.features import append_features
    path = os.path.join(scratch, "features-store")
    features = jobs.lap_features(spark, data_dir("sf0.001"))
    first = append_features(features, path).count()
    assert first == features.count()
    assert append_features(features, path).count() == 0
    assert spark.read.parquet(path).count() == first


def test_interval_and_pit_reloads_write_ledgers(spark, scratch):
    src = data_dir("sf0.01")
    api = read_table(spark, src, "api_responses")
    at = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    rows = loading.race_interval_load(api, read_table(spark, src, "sessions"))
    base = os.path.join(scratch, "reloads")
    loading.apply_interval_load(rows, os.path.join(base, "intervals"), None,
                                os.path.join(base, "large-ledger-1"), at)
    stored = spark.read.parquet(os.path.join(base, "intervals"))
    assert stored.count() == rows.count() > 0
    again = loading.race_interval_load(api, read_table(spark, src, "sessions"), stored)
    assert again.count() == 0
    ledger = spark.read.parquet(os.path.join(base, "large-ledger-1"))
    assert ledger.select("meeting_key", "session_key", "driver_number").distinct().count() \
        == rows.select("meeting_key", "session_key", "driver_number").distinct().count()

    pit = read_table(spark, src, "pit")
    pit_path = os.path.join(base, "pit")
    pit.write.parquet(pit_path)
    back = loading.pit_backfill(api, spark.read.parquet(pit_path), read_table(spark, src, "drivers"))
    sessions = read_table(spark, src, "sessions").select("meeting_key", "session_key")
    n = back.count()
    loading.apply_pit_backfill(back, pit_path, read_table(spark, src, "ingestion_logs"),
                               os.path.join(base, "ledger-1"), at, sessions)
    assert spark.read.parquet(pit_path).count() == pit.count() + n
    assert loading.pit_backfill(api, spark.read.parquet(pit_path),
                                read_table(spark, src, "drivers")).count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_upsert_ledger_matches_its_sql(spark, tables):
    from gridwalk import jobs
    from tests.compare import assert_same
    from tests.conftest import duck_for
    folder = data_dir(tables)
    at = dt.datetime(2026, 6, 1, 12, 0, tzinfo=dt.timezone.utc)
    actual = jobs.upsert_ledger(spark, folder, at=at).toPandas()
    expected = duck_for(folder).execute(
        loading.upsert_ledger_sql("TIMESTAMP '2026-06-01 12:00:00'")).df()
    assert_same(actual, expected, ["meeting_key", "session_key", "table_name"])


def test_dashboard_rebuild_keeps_versions(spark, scratch):
    from gridwalk.plans import dashboards
    src = data_dir("sf0.001")
    t = {n: read_table(spark, src, n) for n in ["sessions", "drivers", "laps", "car_data"]}
    tables = dashboards.dashboard_tables(t["sessions"], t["drivers"], t["laps"], t["car_data"])
    location = os.path.join(scratch, "dashboards")
    first = {r.table_name: r.n_rows for r in
             dashboards.rebuild_dashboard_tables(spark, tables, location, "v1").collect()}
    dashboards.rebuild_dashboard_tables(spark, tables, location, "v2")
    assert first["best_laps"] == tables["best_laps"].count()
    latest = dashboards.read_dashboard_table(spark, location, "best_laps")
    assert latest.count() == first["best_laps"]
    assert spark.read.parquet(os.path.join(location, "best_laps")).count() == 2 * first["best_laps"]


def test_landed_stream_restarts_without_loss_or_duplicates(spark, scratch):
    from gridwalk.plans.loading import ENDPOINT_KEYS, ENDPOINT_TABLE
    from gridwalk.streaming import landed
    src = data_dir("sf0.01")
    base = os.path.join(scratch, "landed-stream")
    api = read_table(spark, src, "api_responses")
    inbox = os.path.join(base, "inbox")
    # Responses land in two files: the early half first, the rest later.
    import pyarrow.compute as pc
    import pyarrow.parquet as pq
    raw = pq.read_table(os.path.join(src, "api_responses.parquet"))
    early = raw.filter(pc.less(raw["response_id"], 100030))
    late = raw.filter(pc.greater_equal(raw["response_id"], 100030))
    os.makedirs(inbox)
    pq.write_table(early, os.path.join(inbox, "a.parquet"))
    before_load = {endpoint: read_table(spark, src, table) for endpoint, table in ENDPOINT_TABLES}
    tables, ck = os.path.join(base, "tables"), os.path.join(base, "checkpoint")

    def run_once():
        stream = landed.read_landed_stream(spark, inbox, api.schema)
        landed.run_landed_load(stream, tables, ck, before_load).awaitTermination()
        return {r.table_name: r.n_rows for r in landed.stored_counts(LoadStore(spark, tables), before_load).collect()}

    first = run_once()
    assert run_once() == first
    pq.write_table(late, os.path.join(inbox, "b.parquet"))
    third = run_once()
    assert all(third[t] >= first.get(t, 0) for t in third)
    assert third != first
    def repeats(df, keys):
        df = df.where(" AND ".join(f"{k} IS NOT NULL" for k in keys))
        return df.count() - df.dropDuplicates(keys).count()

    for endpoint, table in ENDPOINT_TABLE.items():
        rows = LoadStore(spark, tables).with_stored(before_load.get(endpoint), table)
        if rows is None:
            continue
        keys = ENDPOINT_KEYS[endpoint]
        before = (repeats(read_table(spark, src, table), keys)
                  if os.path.exists(os.path.join(src, f"{table}.parquet")) else 0)
        assert repeats(rows, keys) == before, table
