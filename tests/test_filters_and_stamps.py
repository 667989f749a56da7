"""API-style filters and audit stamps."""

from __future__ import annotations

import datetime as dt

import pytest

from gridwalk.functions.times import stamp_rows
from gridwalk.operators.filters import filter_rows
from tests.builders import POSITIONS_SCHEMA, frame, position


def test_api_filter_terms(spark):
    df = frame(spark, [position(1, 0.0, 3), position(1, 30.0, 2), position(2, 30.0, 1),
                       position(1, 90.0, 1)], POSITIONS_SCHEMA)
    got = filter_rows(df, "driver_number=1&date>=2024-03-02T15:00:30+00:00&position<3").collect()
    assert sorted(r.position for r in got) == [1, 2]
    assert filter_rows(df, "session_key=1&position>2").count() == 1
    with pytest.raises(ValueError):
        filter_rows(df, "nope=1")


def test_stamp_rows(spark):
    df = frame(spark, [position(1, 0.0, 3)], POSITIONS_SCHEMA)
    at = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    assert stamp_rows(df, "last_ingested", at).first().last_ingested == at.replace(tzinfo=None)
    assert stamp_rows(df).first().created_at is not None
