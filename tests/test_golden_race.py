"""A two-driver race worked out by hand, through the feature plan."""

from __future__ import annotations

import pytest

from gridwalk.operators.laps import best_laps
from gridwalk.plans.features import lap_features, next_lap_label
from tests.builders import (LAPS_SCHEMA, PIT_SCHEMA, POSITIONS_SCHEMA, SESSIONS_SCHEMA,
                            STINTS_SCHEMA, at, frame, lap, pit, position, session, stint)


@pytest.fixture(scope="module")
def race(spark):
    laps = frame(spark, [
        lap(1, 1, None, 90.0), lap(1, 2, 90.0, 110.0), lap(1, 3, 200.0, 89.0),
        lap(2, 1, None, 91.5), lap(2, 2, 91.5, 92.0),
    ], LAPS_SCHEMA)
    sessions = frame(spark, [session()], SESSIONS_SCHEMA)
    stints = frame(spark, [stint(1, 1, 1, 2, "SOFT"), stint(1, 2, 3, 3, "HARD"),
                           stint(2, 1, 1, 2, "MEDIUM")], STINTS_SCHEMA)
    pits = frame(spark, [pit(1, 150.0, 22.5, 2)], PIT_SCHEMA)
    positions = frame(spark, [position(1, 0.0, 2), position(2, 0.0, 1),
                              position(1, 95.0, 1), position(2, 95.0, 2)], POSITIONS_SCHEMA)
    return laps, sessions, positions, pits, stints


def test_feature_rows(spark, race):
    out = lap_features(*race).orderBy("driver_number", "lap_number").collect()
    got = [(r.driver_number, r.lap_number, r.current_tire, r.laps_on_current_tire, r.box_stops,
            r.previous_lap_time, None if r.lap_time_delta is None else round(r.lap_time_delta, 6),
            round(r.accumulated_time, 6), round(r.race_percentage_completed, 2),
            r.position_in_race, r.time_difference_with_leader, r.time_since_last_box_stop)
           for r in out]
    assert got == [
        (1, 1, "SOFT", 1, 0.0, None, None, 90.0, 33.33, 2, 0.0, 0.0),
        (1, 2, "SOFT", 2, 1.0, 90.0, 20.0, 200.0, 66.67, 1, 0.0, 90.0),
        (1, 3, "HARD", 1, 0.0, 110.0, -21.0, 289.0, 100.0, 1, 0.0, 0.0),
        (2, 1, "MEDIUM", 1, 0.0, None, None, 91.5, 50.0, 1, 0.0, 0.0),
        (2, 2, "MEDIUM", 2, 0.0, 91.5, 0.5, 183.5, 100.0, 2, 1.5, 91.5),
    ]
    assert [r.box_stop_time for r in out] == [None, 22.5, None, None, None]
    assert out[0].date == at(0).replace(tzinfo=None)
    assert [r.session_key for r in out] == ["1"] * 5


def test_next_lap_labels_only_first_laps(spark, race):
    labelled = next_lap_label(lap_features(*race)).orderBy("driver_number", "lap_number")
    assert [r.next_lap_time for r in labelled.collect()] == [110.0, None, None, 92.0, None]
