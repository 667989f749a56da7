"""Physical-plan guards: shuffle counts of the main jobs must not grow.

Broadcasting is disabled for these checks, which is how the plans look when
every table is far too large to broadcast. The plans are those of the rows that
the jobs write."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from gridwalk import jobs
from gridwalk.operators.laps import best_laps
from gridwalk.sources.tables import Tables
from tests.conftest import data_dir


def explain(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def scans_of(text: str, table: str) -> int:
    """Parquet scans of one table in the plan details."""
    return len(re.findall(r"Location: [^\n]*/%s\.parquet" % table, text))


@pytest.fixture
def no_broadcast(spark):
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    old = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_bodies_of_landed_responses_are_not_shuffled(spark, no_broadcast):
    from gridwalk.plans import loading
    api = Tables(spark, data_dir("sf0.01")).api_responses
    text = explain(loading.session_weather_summary(api))
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[([^\]]*)\]", text)
    assert inputs and not any("body" in columns for columns in inputs)
    scans = [line for line in text.split("\n") if line.startswith("PushedFilters")]
    assert scans and all("EqualTo(endpoint,weather)" in line for line in scans)


def test_time_slice_bounds_reach_the_scan(spark):
    text = explain(jobs.time_slice(spark, data_dir("sf0.01")))
    pushed = [line for line in text.split("\n") if line.startswith("PushedFilters")]
    assert any("GreaterThan(date" in p and "LessThanOrEqual(date" in p for p in pushed), pushed
