"""Streams over folders of message files, fed one file per micro-batch."""

from __future__ import annotations

import datetime as dt
import json
import os

import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gridwalk.streaming import live, messages

T0 = dt.datetime(2023, 3, 3, 19, 0, 0, tzinfo=dt.timezone.utc)
OFFSETS = {"n": 0}


def msg(topic, seconds, driver=7, **fields):
    date = (T0 + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S.%f") + "+00:00"
    value = {"driver_number": driver, "session_key": 7001, "meeting_key": 1103, "date": date,
             **fields}
    OFFSETS["n"] += 1
    return (topic, 0, OFFSETS["n"], T0 + dt.timedelta(seconds=OFFSETS["n"]), json.dumps(value))


def car(seconds, speed, driver=7):
    return msg("car_data_topic", seconds, driver, rpm=10000, speed=speed, n_gear=7, throttle=99,
               brake=0, drs=0)


def pos(seconds, position, driver=7):
    return msg("position_topic", seconds, driver, position=position)


ARROW_SCHEMA = pa.schema([("topic", pa.string()), ("kafka_partition", pa.int32()),
                          ("kafka_offset", pa.int64()), ("kafka_ts", pa.timestamp("us", tz="UTC")),
                          ("value", pa.string())])


def land(spark, folder, index, rows):
    """Land one file of raw messages; the stream reads one file per batch."""
    os.makedirs(folder, exist_ok=True)
    table = pa.Table.from_pylist([dict(zip(ARROW_SCHEMA.names, r)) for r in rows], ARROW_SCHEMA)
    pq.write_table(table, os.path.join(folder, f"batch-{index:03d}.parquet"))
    time.sleep(0.05)


def run(stream, base, name):
    q = live.run_to_folder(stream, os.path.join(base, name, "out"), os.path.join(base, name, "ck"))
    q.awaitTermination()
    return q


@pytest.fixture
def folder(scratch, request):
    path = os.path.join(scratch, "streams", request.node.name)
    os.makedirs(path, exist_ok=True)
    return path


def read_stream(spark, folder):
    return messages.read_message_files(spark, os.path.join(folder, "in"), file_glob="*.parquet",
                                       files_per_batch=1)


def test_one_sample_per_second_and_late_events_dropped(spark, folder):
    src = os.path.join(folder, "in")
    # Four samples in one second; then the clock moves on three minutes.
    # Late rows are filtered with the previous batch's watermark and state is
    # evicted with the current one, so batch 2 still sees the state of second
    # 0 (its late sample is a duplicate) and keeps second 1, while the sample
    # of second 2 arriving in batch 3 is behind the watermark and dropped.
    land(spark, src, 0, [car(0.1, 300), car(0.3, 301), car(0.5, 302), car(0.9, 303)])
    land(spark, src, 1, [car(180.2, 250)])
    land(spark, src, 2, [car(0.95, 304), car(1.5, 260)])
    land(spark, src, 3, [car(2.2, 270), car(181.0, 240)])
    run(live.telemetry_per_second(read_stream(spark, folder)), folder, "dedup")
    out = spark.read.parquet(os.path.join(folder, "dedup", "out")).collect()
    seconds = sorted(r.second for r in out)
    assert seconds == [dt.datetime(2023, 3, 3, 19, 0, 0), dt.datetime(2023, 3, 3, 19, 0, 1),
                       dt.datetime(2023, 3, 3, 19, 3, 0), dt.datetime(2023, 3, 3, 19, 3, 1)]
    first = [r for r in out if r.second == dt.datetime(2023, 3, 3, 19, 0, 0)][0]
    assert first.speed in (300, 301, 302, 303)


def test_position_join_and_restart(spark, folder):
    src = os.path.join(folder, "in")
    land(spark, src, 0, [car(0.2, 300), pos(0.5, 3), pos(0.5, 3), pos(2.5, 4),
                         car(5.1, 280, driver=8), pos(5.7, 1, driver=8)])
    stream = live.position_speed(read_stream(spark, folder))
    run(stream, folder, "join")
    # A truncated message (made up for the test) decodes to nothing.
    land(spark, src, 1, [("position_topic", 0, 999, T0, '{"driver_number": 7, "sess'),
                         car(10.3, 310), pos(10.4, 2)])
    run(live.position_speed(read_stream(spark, folder)), folder, "join")
    run(live.position_speed(read_stream(spark, folder)), folder, "join")
    out = spark.read.parquet(os.path.join(folder, "join", "out")).collect()
    got = sorted((r.driver_number, r.position, r.speed) for r in out)
    # The position at 2.5 s has no telemetry in its second; the re-sent
    # message counts once; restarts add nothing twice.
    assert got == [(7, 2, 310), (7, 3, 300), (8, 1, 280)]


def test_running_order_keeps_latest_date(spark, folder):
    src = os.path.join(folder, "in")
    land(spark, src, 0, [pos(1.0, 5), pos(2.0, 4), pos(2.0, 6, driver=8)])
    land(spark, src, 1, [pos(1.5, 1), pos(3.0, 2, driver=8), pos(3.0, 1, driver=8)])
    base = os.path.join(folder, "order")
    q = live.run_running_order(read_stream(spark, folder), os.path.join(base, "log"),
                               os.path.join(base, "ck"))
    q.awaitTermination()
    table = {r.driver_number: (r.position, r.last_change)
             for r in live.read_running_order(spark, os.path.join(base, "log")).collect()}
    assert table[7][0] == 4 and table[8][0] == 1
    assert table[7][1] == dt.datetime(2023, 3, 3, 19, 0, 2)


def test_stream_jobs_match_batch_keys(spark):
    """Run over the stored messages in one batch: every key appears once, and
    the kept speed is one of that second's telemetry speeds."""
    from gridwalk import jobs
    from gridwalk.streaming.messages import DECODED_MESSAGES_CTE
    from tests.conftest import data_dir, duck_for
    folder = data_dir("sf0.01")
    con = duck_for(folder)
    valid = """driver_number IS NOT NULL AND session_key IS NOT NULL
               AND meeting_key IS NOT NULL AND date IS NOT NULL"""
    car = con.execute(f"""
        WITH {DECODED_MESSAGES_CTE}
        SELECT driver_number, session_key, meeting_key, date_trunc('second', date) AS second,
               list(DISTINCT speed) AS speeds
        FROM decoded WHERE topic = 'car_data_topic' AND {valid} GROUP BY ALL""").df()
    speeds = {(r.driver_number, r.session_key, r.meeting_key, r.second): set(r.speeds)
              for r in car.itertuples()}
    dedup = jobs.telemetry_dedup_stream(spark, folder).collect()
    assert len(dedup) == len(speeds)
    for r in dedup:
        assert r.speed in speeds[(r.driver_number, r.session_key, r.meeting_key, r.second)]
    pos = con.execute(f"""
        WITH {DECODED_MESSAGES_CTE}
        SELECT DISTINCT driver_number, session_key, meeting_key, date AS position_time, position
        FROM decoded WHERE topic = 'position_topic' AND {valid}""").df()
    expected = {(r.driver_number, r.session_key, r.meeting_key, r.position_time.to_pydatetime(),
                 None if r.position != r.position else int(r.position))
                for r in pos.itertuples()
                if (r.driver_number, r.session_key, r.meeting_key,
                    r.position_time.replace(microsecond=0)) in speeds}
    joined = jobs.live_position_speed(spark, folder).collect()
    got = {(r.driver_number, r.session_key, r.meeting_key, r.position_time, r.position)
           for r in joined}
    assert len(joined) == len(got) == len(expected)
    assert got == expected


def test_join_state_stays_bounded(spark, folder):
    src = os.path.join(folder, "in")
    for i in range(6):
        t = i * 120.0
        land(spark, src, i, [car(t + 0.2, 300 + i), pos(t + 0.5, i + 1), car(t + 1.2, 200),
                             pos(t + 1.7, 9)])
    q = run(live.position_speed(read_stream(spark, folder)), folder, "bounded")
    totals, removed = [], 0
    for p in q.recentProgress:
        for op in p["stateOperators"]:
            totals.append(op["numRowsTotal"])
            removed += op.get("numRowsRemoved", 0)
    # Two minutes between batches: every batch's state expires two batches
    # later, so state never grows with the number of batches.
    assert max(totals) <= 8 and removed > 0
    assert spark.read.parquet(os.path.join(folder, "bounded", "out")).count() == 12
