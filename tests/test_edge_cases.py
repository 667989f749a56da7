"""Edge cases of the lap, stint, telemetry and profiling rules."""

from __future__ import annotations

import datetime as dt

from gridwalk.operators.laps import best_laps
from gridwalk.operators.profile import infer_schema
from gridwalk.plans.features import drop_slow_laps, lap_features, training_set
from gridwalk.plans.summaries import time_chunks
from tests.builders import (LAPS_SCHEMA, PIT_SCHEMA, POSITIONS_SCHEMA, SESSIONS_SCHEMA,
                            STINTS_SCHEMA, frame, lap, pit, position, session, stint)

DRIVERS_SCHEMA = "session_key bigint, driver_number int"


def features_of(spark, laps, stints, pits=(), positions=(), sessions=None):
    return lap_features(
        frame(spark, laps, LAPS_SCHEMA),
        frame(spark, sessions or [session()], SESSIONS_SCHEMA),
        frame(spark, list(positions) or [position(1, 0.0, 1)], POSITIONS_SCHEMA),
        frame(spark, list(pits), PIT_SCHEMA),
        frame(spark, stints, STINTS_SCHEMA))


def test_sector_times_are_kept_apart(spark):
    out = features_of(spark, [lap(1, 1, None, 90.0, sectors=(30.0, 40.0, 20.0))],
                      [stint(1, 1, 1, 5, "SOFT")]).first()
    assert (out.sector_1_time, out.sector_2_time, out.sector_3_time) == (30.0, 40.0, 20.0)


def test_lap_outside_every_stint_drops(spark):
    out = features_of(spark, [lap(1, 1, None, 90.0), lap(1, 2, 90.0, 91.0), lap(1, 3, 181.0, 92.0)],
                      [stint(1, 1, 1, 1, "SOFT"), stint(1, 2, 3, None, "HARD"),
                       stint(1, 3, 3, 3, "HARD")])
    assert sorted(r.lap_number for r in out.collect()) == [1, 3]


def test_two_stops_and_overlapping_stints_give_one_row(spark):
    out = features_of(
        spark, [lap(1, 1, None, 90.0), lap(1, 2, 90.0, 120.0), lap(1, 3, 210.0, 91.0)],
        [stint(1, 1, 1, 2, "SOFT"), stint(1, 2, 2, 3, "HARD")],
        pits=[pit(1, 150.0, 25.0, 2), pit(1, 170.0, 23.0, 2), pit(1, 100.0, None, 2)])
    rows = {r.lap_number: r for r in out.collect()}
    assert len(rows) == 3 and out.count() == 3
    assert rows[2].box_stops == 2.0 and rows[2].box_stop_time == 25.0
    assert rows[2].current_tire == "HARD" and rows[2].laps_on_current_tire == 1
    assert rows[3].accumulated_time == 301.0


def test_best_lap_null_loses_and_ties_go_to_lower_lap(spark):
    laps = frame(spark, [lap(1, 1, None, None), lap(1, 2, 90.0, 88.0), lap(1, 3, 178.0, 88.0),
                         lap(2, 1, None, None)], LAPS_SCHEMA)
    best = {r.driver_number: r for r in best_laps(laps).collect()}
    assert best[1].lap_number == 2
    assert best[2].lap_number == 1 and best[2].lap_duration is None


def test_lap_exactly_at_the_bound_stays(spark):
    out = features_of(spark, [lap(1, 1, None, 100.0), lap(1, 2, 100.0, 120.0),
                              lap(1, 3, 220.0, 120.5)], [stint(1, 1, 1, 3, "SOFT")])
    kept = drop_slow_laps(out).collect()
    assert sorted(r.lap_number for r in kept) == [1, 2]


def test_label_skips_a_removed_first_lap_of_the_next_stint(spark):
    laps = [lap(1, n, None if n == 1 else 100.0 * (n - 1), t) for n, t in
            [(1, 100.0), (2, 101.0), (3, 100.5), (4, 200.0), (5, 101.5)]]
    out = features_of(spark, laps, [stint(1, 1, 1, 2, "SOFT"), stint(1, 2, 3, 3, "SOFT"),
                                    stint(1, 3, 4, 6, "HARD")])
    rows = {r.lap_number: r.next_lap_time for r in training_set(out).collect()}
    # Lap 3 is the one-lap stint (tyre lap 1); lap 4 opens the next stint but
    # is slow and removed, so lap 3 is labelled with lap 5 (tyre lap 2).
    assert rows == {3: 101.5}


def test_two_hour_race_gives_thirteen_chunks(spark):
    sessions = frame(spark, [session(start=0.0, end=7200.0)], SESSIONS_SCHEMA)
    drivers = frame(spark, [(1, 44), (1, 44), (1, 16)], DRIVERS_SCHEMA)
    chunks = time_chunks(sessions, drivers)
    assert chunks.count() == 26
    last = chunks.where("driver_number = 44").orderBy("chunk_index").collect()[-1]
    assert last.chunk_index == 12
    assert last.chunk_end - last.chunk_start == dt.timedelta(minutes=10)


def test_draft_types(spark):
    # Made-up landed responses for the test.
    body = ('[{"a": 1, "b": 1, "c": 1, "d": 2.5, "e": "2024-01-02", "f": "2024-01-02T10:00:00+00:00"},'
            ' {"a": 2, "b": 2.5, "c": null, "d": "x", "e": "2024-02-30", "f": " 7 "}]')
    api = spark.createDataFrame(
        [(1, "test", "q=1", dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc), 200, body),
         (2, "test", "q=2", dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc), 500, None)],
        "response_id bigint, endpoint string, request_query string, fetched_at timestamp, "
        "http_status int, body string")
    types = {r.field: (r.sql_type, r.n_values) for r in infer_schema(api).collect()}
    assert types == {"a": ("INTEGER", 2), "b": ("REAL", 2), "c": ("TEXT", 2), "d": ("REAL", 2),
                     "e": ("TEXT", 2), "f": ("TEXT", 2)}
