"""Streams over stored tables that are a single file, a folder of files or empty."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gridwalk import jobs
from tests.test_streaming import ARROW_SCHEMA, car, pos


def store(tables_dir: str, layout: str) -> str:
    """Two made-up messages per topic as topic_messages.parquet; none if the layout is 'empty'."""
    path = os.path.join(tables_dir, "topic_messages.parquet")
    rows = [] if layout == "empty" else [pos(1.0, 5), car(1.2, 300), pos(2.0, 4), car(2.4, 310)]
    table = pa.Table.from_pylist([dict(zip(ARROW_SCHEMA.names, r)) for r in rows], ARROW_SCHEMA)
    os.makedirs(path if layout == "folder" else tables_dir)
    if layout == "folder":
        for i in range(2):
            pq.write_table(table.slice(2 * i, 2), os.path.join(path, f"part-{i}.parquet"))
    else:
        pq.write_table(table, path)
    return tables_dir


@pytest.mark.parametrize("layout", ["file", "folder", "empty"])
def test_running_order_of_a_stored_table(spark, scratch, layout):
    tables = store(os.path.join(scratch, f"order-{layout}"), layout)
    rows = [(r.driver_number, r.position) for r in jobs.live_running_order(spark, tables).collect()]
    assert rows == ([] if layout == "empty" else [(7, 4)])


@pytest.mark.parametrize("layout", ["file", "folder", "empty"])
def test_telemetry_seconds_of_a_stored_table(spark, scratch, layout):
    tables = store(os.path.join(scratch, f"seconds-{layout}"), layout)
    speeds = sorted(r.speed for r in jobs.telemetry_dedup_stream(spark, tables).collect())
    assert speeds == ([] if layout == "empty" else [300, 310])
