"""Hand-worked cases: records before their parents, malformed JSON, white space,
wrong dates, NULL ledger keys, and the summaries of race control and gaps.

All responses, messages and laps here are made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gridwalk import jobs
from gridwalk.operators.laps import pit_out_flag
from gridwalk.operators.profile import value_class
from gridwalk.plans import loading
from gridwalk.plans.race_summaries import interval_gap_summary, race_control_summary
from gridwalk.sources.landed import successful
from tests.conftest import data_dir

RESPONSE = "response_id long, endpoint string, request_query string, fetched_at timestamp, http_status int, body string"
AT = dt.datetime(2030, 1, 1)


def responses(spark, *rows):
    return spark.createDataFrame([(k, e, q, AT, 200, b) for k, (e, q, b) in enumerate(rows)], RESPONSE)


def test_laps_that_land_before_their_roster_are_stored_later(spark, scratch):
    session = ("sessions", "meeting_key=5", '[{"session_key": 50, "meeting_key": 5, "session_name": "Race"}]')
    meeting = ("meetings", "year=2030", '[{"meeting_key": 5, "year": 2030}]')
    lap = ("laps", "session_key=50", '[{"session_key": 50, "meeting_key": 5, "driver_number": 7, "lap_number": 1}]')
    roster = ("drivers", "session_key=50", '[{"session_key": 50, "meeting_key": 5, "driver_number": 7}]')
    folder = f"{scratch}/late-roster"
    ledger = spark.createDataFrame([], "meeting_key long, session_key long, table_name string, last_ingested timestamp")

    def load(api, number):
        nonlocal ledger
        stored, quarantine = {}, None
        if number:
            quarantine = spark.read.parquet(f"{folder}/quarantine")
            stored = {e: spark.read.parquet(f"{folder}/{loading.ENDPOINT_TABLE[e]}") for e in loading.ENDPOINT_TABLE}
        plan = loading.incremental_load(api, stored, ledger, quarantine=quarantine)
        loading.apply_load(plan, folder, f"{folder}/quarantine", ledger, f"{folder}/ledger-{number}", AT)
        ledger = spark.read.parquet(f"{folder}/ledger-{number}")
        return [spark.read.parquet(f"{folder}/{t}").count() for t in ("laps", "quarantine")]

    assert load(responses(spark, meeting, session, lap), 0) == [0, 1]
    assert ledger.count() == 0
    assert load(responses(spark, meeting, session, lap), 1) == [0, 1]
    assert load(responses(spark, meeting, session, lap, roster), 2) == [1, 1]
    assert {r.table_name for r in ledger.collect()} == {"drivers", "laps"}


def test_a_waiting_record_is_tried_again_after_its_table_was_logged(spark):
    api = responses(spark, ("pit", "session_key=1", '[{"driver_number": 9, "session_key": 1, "meeting_key": 5, '
                                                    '"date": "2030-01-01T10:00:00+00:00"}]'))
    keys = "session_key long, driver_number int, meeting_key long"
    stored = {"meetings": spark.createDataFrame([(5,)], "meeting_key long"),
              "sessions": spark.createDataFrame([(1, 5)], "session_key long, meeting_key long"),
              "drivers": spark.createDataFrame([(1, 9, 5)], keys)}
    ledger = spark.createDataFrame([(5, 1, "pit", AT)], "meeting_key long, session_key long, table_name string, last_ingested timestamp")
    quarantine = spark.createDataFrame([("pit", 0, 1, "missing_parent")], "endpoint string, response_id long, ordinal int, reason string")
    assert loading.incremental_load(api, stored, ledger).report.count() == 0
    assert loading.incremental_load(api, stored, ledger, quarantine=quarantine).report.first().inserted == 1


def test_text_after_the_json_value_is_malformed(spark):
    bodies = ['[{"a":1}]', '[{"a":1}]x', "[1,2]]", "[1,2],3", '[{"a":1}] \n', "[]", "{}", None]
    api = responses(spark, *[("laps", str(k), b) for k, b in enumerate(bodies)])
    assert sorted(r.response_id for r in successful(api).collect()) == [0, 4, 5]


def test_white_space_of_any_kind_is_ignored(spark):
    row = spark.createDataFrame([("\ttrue\n", "\t7\r\n")], "flag string, number string").select(
        pit_out_flag("flag").alias("flag"), value_class(F.col("number")).alias("kind")).first()
    assert tuple(row) == (True, "INT")


def test_ledger_keeps_one_row_for_a_triple_without_meeting(spark):
    schema = "meeting_key long, session_key long, table_name string"
    loaded = spark.createDataFrame([(None, 4, "pit")], schema)
    ledger = loaded.withColumn("last_ingested", F.lit(AT))
    assert loading.upsert_ledger(ledger, loaded, AT).count() == 1


def test_jobs_add_nothing_to_a_target_that_has_their_rows(spark, scratch):
    for name in ("insert_new_rows", "lap_features"):
        run, target = getattr(jobs, name), f"{scratch}/target-{name}"
        assert run(spark, data_dir("sf0.001"), target=target).count() > 0
        assert run(spark, data_dir("sf0.001"), target=target).count() == 0


def test_race_control_summary(spark):
    def message(second, text, flag="null"):
        return f'{{"session_key": 1, "date": "2030-01-01T10:00:{second:02}+00:00", "message": "{text}", "flag": {flag}}}'

    body = ",".join([message(1, "SAFETY CAR DEPLOYED"), message(5, " safety car deployed "), message(5, " safety car deployed "),
                     message(9, "Safety car in this lap"), message(10, "x", '"yellow "'), message(11, "x", '"RED"'),
                     message(20, "SAFETY CAR DEPLOYED"), '{"session_key": null}', '{"session_key": 2}'])
    rows = race_control_summary(responses(spark, ("race_control", "session_key=1", f"[{body}]"))).collect()
    assert sorted(map(tuple, rows)) == [(1, 6, 2, 1, 1, 0, 2, 8.0), (2, 1, 0, 0, 0, 0, 0, 0.0)]


def test_interval_gap_summary(spark):
    gaps = ["1.5", "2.5", "9", "4", " +2 laps ", "+1 LAP", "retired", None]
    rows = spark.createDataFrame([(1, 7, g) for g in gaps] + [(1, 8, None)], "session_key long, driver_number int, gap_to_leader string")
    assert sorted(map(tuple, interval_gap_summary(rows).collect())) == [(1, 7, 8, 4, 3.25, 9.0, 2), (1, 8, 1, 0, None, None, 0)]
