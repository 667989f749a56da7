"""Approximate quantiles within their rank tolerance; time slices; topic
replay; day-partitioned telemetry."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import numpy as np
from pyspark.sql import functions as F

from gridwalk import jobs
from gridwalk.sources import partitioned
from gridwalk.sources.tables import read_table
from gridwalk.streaming.publish import publish_messages
from tests.builders import CAR_SCHEMA, POSITIONS_SCHEMA, at, frame, position, sample
from tests.conftest import data_dir, duck_for


def within_rank(values: np.ndarray, q: float, got: float) -> bool:
    """``got`` must be a value whose rank lies within 0.01 n of the exact
    q-quantile's rank (smallest v with at least q n values <= v)."""
    v = np.sort(values)
    n = len(v)
    exact_rank = max(1, math.ceil(q * n))
    lo, hi = np.searchsorted(v, got, "left") + 1, np.searchsorted(v, got, "right")
    if lo > hi:
        return False
    return lo - 0.01 * n <= exact_rank <= hi + 0.01 * n


def test_lap_time_quantiles_within_tolerance(spark):
    folder = data_dir("odd")
    out = jobs.lap_time_quantiles(spark, folder).collect()
    con = duck_for(folder)
    values = con.execute("""
        SELECT s.circuit_key, s.session_type, min(l.lap_duration) AS t
        FROM laps l JOIN sessions s ON s.session_key = l.session_key
        WHERE l.lap_duration IS NOT NULL
        GROUP BY s.circuit_key, s.session_type, l.session_key, l.driver_number, l.lap_number
    """).df()
    assert len(out) == len(values.groupby(["circuit_key", "session_type"]))
    for r in out:
        group = values[(values.circuit_key == r.circuit_key)
                       & (values.session_type == r.session_type)].t.to_numpy()
        assert r.n == len(group)
        for q, got in [(0.1, r.p10), (0.5, r.p50), (0.9, r.p90)]:
            assert within_rank(group, q, got), (r, q)


def test_speed_quantiles_within_tolerance(spark):
    folder = data_dir("sf0.01")
    out = jobs.speed_quantiles_by_circuit(spark, folder).collect()
    con = duck_for(folder)
    values = con.execute("""
        SELECT s.circuit_key, c.speed FROM (SELECT DISTINCT * FROM car_data) c
        JOIN sessions s ON s.session_key = c.session_key""").df()
    for r in out:
        group = values[values.circuit_key == r.circuit_key].speed.to_numpy()
        assert r.n == len(group) and r.max_speed == group.max()
        assert within_rank(group, 0.5, r.p50) and within_rank(group, 0.95, r.p95)


def test_publish_slices_and_round_trip(spark):
    pos = frame(spark, [position(1, 30.0, 3), position(1, 30.001, 2), position(2, 59.0, 1)],
                POSITIONS_SCHEMA)
    car = frame(spark, [sample(1, 0.0, 100), sample(1, 60.0, 120), sample(1, 95.0, 130)],
                CAR_SCHEMA)
    msgs = publish_messages(pos, car, at(0.0), at(90.0)).collect()
    ends = {(m.topic, m.driver_number, m.date): m.slice_end for m in msgs}
    naive = {k: v for k, v in ends.items()}
    assert len(msgs) == 4
    assert naive[("position_topic", 1, at(30.0).replace(tzinfo=None))] == at(30.0).replace(tzinfo=None)
    assert naive[("position_topic", 1, at(30.001).replace(tzinfo=None))] == at(60.0).replace(tzinfo=None)
    assert naive[("car_data_topic", 1, at(60.0).replace(tzinfo=None))] == at(60.0).replace(tzinfo=None)
    for m in msgs:
        value = json.loads(m.value)
        parsed = dt.datetime.fromisoformat(value["date"]).astimezone(dt.timezone.utc)
        assert parsed.replace(tzinfo=None) == m.date
        assert value["driver_number"] == m.driver_number
    car_msg = [m for m in msgs if m.topic == "car_data_topic"][0]
    assert set(json.loads(car_msg.value)) == set(CAR_SCHEMA.replace(",", "").split()[0::2])


def test_day_partitions_hold_every_row_and_prune(spark, scratch):
    folder = data_dir("sf0.01")
    car = read_table(spark, folder, "car_data")
    path = os.path.join(scratch, "car-by-day")
    partitioned.write_by_day(car, path)
    written = spark.read.parquet(path)
    assert written.count() == car.count()
    days = sorted(r.day for r in written.select("day").distinct().collect())
    one = partitioned.read_days(spark, path, days[0], days[0])
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "day" in plan
    assert {p.split("=")[0] for p in os.listdir(path) if not p.startswith((".", "_"))} == {"day"}
    assert one.count() == car.where(F.to_date(F.col("date")) == F.lit(days[0])).count()
