"""Weather and per-driver loads and the comparison of laps fetched again, on small responses made up
for the tests."""

from __future__ import annotations

import json
import os

from gridwalk import jobs
from gridwalk.plans import landed_loads
from gridwalk.plans.loading import read_additions
from tests.builders import LAPS_SCHEMA, at, iso, lap
from tests.conftest import data_dir

API_SCHEMA = ("response_id bigint, endpoint string, request_query string, fetched_at timestamp, "
              "http_status int, body string")
LEDGER_SCHEMA = "meeting_key bigint, session_key bigint, table_name string, last_ingested timestamp"


def responses(spark, *rows):
    return spark.createDataFrame(
        [(i, endpoint, query, at(i), 200, json.dumps(body)) for i, (endpoint, query, body) in enumerate(rows, 1)], API_SCHEMA)


def test_weather_rejects_missing_keys_and_skips_logged_sessions(spark):
    def reading(session, seconds, **values):
        return {"session_key": session, "meeting_key": 5, "date": iso(seconds), **values}

    api = responses(spark,
                    ("weather", "session_key=1", [reading(1, 0, rainfall=1, humidity=40), reading(1, 0, humidity=99),
                                                  reading(1, 60, rainfall=0.5, extra=1), reading(None, 0), reading(1, None)]),
                    ("weather", "session_key=2", [reading(2, 0)]))
    ledger = spark.createDataFrame([(5, 2, "weather", at(0)), (5, 1, "laps", at(0))], LEDGER_SCHEMA)
    rows, rejects = landed_loads.weather_load(api, ledger)
    assert {(r.session_key, r.humidity, r.rainfall) for r in rows.collect()} == {(1, 40.0, 1), (1, None, None)}
    assert {(r.response_id, r.ordinal) for r in rejects.collect()} == {(1, 4), (1, 5)}


def test_weather_load_twice_adds_nothing(spark, scratch):
    target = os.path.join(scratch, "weather-twice")
    assert jobs.weather_load(spark, data_dir("sf0.001"), target).count() > 0
    logged = read_additions(spark, f"{target}/ledger").where("table_name = 'weather'").count()
    assert logged > 0
    assert jobs.weather_load(spark, data_dir("sf0.001"), target).count() == 0


def test_only_entered_drivers_without_records_load(spark):
    def sample(driver, seconds):
        return {"session_key": 1, "meeting_key": 5, "driver_number": driver, "date": iso(seconds), "x": 1, "y": 2, "z": 3}

    api = responses(spark, ("location", "a", [sample(7, 0), sample(7, 0), sample(7, 1), sample(8, 0), sample(9, 0)]))
    entered = spark.createDataFrame([(1, 7), (1, 8)], "session_key bigint, driver_number int")
    stored = entered.where("driver_number = 8")
    rows = landed_loads.pending_driver_records(api, "location", entered, stored).collect()
    assert sorted((r.driver_number, r.date.second, r.x) for r in rows) == [(7, 0, 1), (7, 1, 1)]


def test_changed_missing_and_new_laps(spark):
    def landed(number, duration):
        return {"driver_number": 4, "session_key": 1, "meeting_key": 100, "i1_speed": 280, "i2_speed": 290, "st_speed": 300,
                "date_start": iso(number), "lap_duration": duration, "is_pit_out_lap": False, "lap_number": number}

    stored = spark.createDataFrame([lap(4, 1, 1, 90.0), lap(4, 2, 2, 91.0), lap(4, 2, 2, 92.0), lap(4, 3, 3, 93.0),
                                    lap(4, 4, 4, 94.0), lap(4, 1, 1, 95.0, session=2)], LAPS_SCHEMA)
    api = responses(spark, ("laps", "session_key=1", [landed(1, 90.0), landed(2, 92.0), landed(3, 93.5), landed(5, 95)]))
    changes = {r.lap_number: tuple(r)[3:] for r in landed_loads.refetched_lap_changes(api, stored).collect()}
    assert changes == {3: ("changed", "lap_duration", 93.0, 93.5), 4: ("not_landed", None, 94.0, None),
                       5: ("not_stored", None, None, 95.0)}
