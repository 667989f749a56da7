"""Telemetry in buckets, topics in folders, versions with marks, and batches stored before."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from gridwalk.plans import dashboards
from gridwalk.sources import telemetry_store
from gridwalk.sources.jdbc import unseen_rows
from gridwalk.streaming import live, messages, publish
from tests.builders import CAR_SCHEMA, POSITIONS_SCHEMA, at, position, sample
from tests.conftest import data_dir
from tests.test_plans import explain


def test_one_driver_s_samples_are_in_many_buckets(spark, tmp_path):
    rows = spark.createDataFrame([sample(4, 60 * k, 300) for k in range(400)], CAR_SCHEMA)
    stored = telemetry_store.append_telemetry(rows, str(tmp_path), buckets=8)
    sizes = [r["count"] for r in stored.groupBy(F.input_file_name()).count().collect()]
    assert len(sizes) == 8 and max(sizes) < 100


def test_each_side_of_the_live_join_reads_its_own_topic(spark, tmp_path):
    raw = spark.read.parquet(f"{data_dir('sf0.01')}/topic_messages.parquet")
    folder = f"{tmp_path}/topics"
    messages.write_topic_files(raw, folder)
    positions, cars = (messages.read_topic_files(spark, folder, t) for t in (messages.POSITION_TOPIC, messages.CAR_DATA_TOPIC))
    query = live.run_to_folder(live.position_speed(positions, telemetry=cars), f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    query.awaitTermination()
    read = {s["description"].split("topic=")[1].rstrip("]"): s["numInputRows"] for p in query.recentProgress for s in p["sources"]
            if s["numInputRows"]}
    assert read == {r.topic: r["count"] for r in raw.groupBy("topic").count().collect()}
    assert spark.read.parquet(f"{tmp_path}/out").count() > 0


def test_a_version_without_its_mark_is_not_read(spark, tmp_path):
    location = str(tmp_path)
    dashboards.rebuild_dashboard_tables(spark, {"best_laps": spark.range(3)}, location, "v1")
    # A rebuild that stopped: some rows of a newer version, but no mark.
    spark.range(1).withColumn("version", F.lit("v2")).write.mode("append").partitionBy("version").parquet(f"{location}/best_laps")
    assert dashboards.read_dashboard_table(spark, location, "best_laps").count() == 3
    dashboards.rebuild_dashboard_tables(spark, {"best_laps": spark.range(5)}, location, "v3")
    assert dashboards.read_dashboard_table(spark, location, "best_laps").count() == 5


def test_only_rows_that_a_table_lacks_are_chosen(spark):
    schema = "driver_number int, date timestamp, speed int"
    batch = spark.createDataFrame([(1, at(0), 1), (1, at(0), 2), (1, at(1), 3), (2, at(0), 4), (None, at(0), 5)], schema)
    keys = ["driver_number", "date"]
    empty = batch.limit(0)
    assert unseen_rows(batch, empty, keys).count() == 3 and unseen_rows(empty, batch, keys).count() == 0
    partly = spark.createDataFrame([(1, at(0), 9), (7, at(50), 9)], schema)
    assert {(r.driver_number, r.speed) for r in unseen_rows(batch, partly, keys).collect()} == {(1, 3), (2, 4)}
    assert unseen_rows(batch, batch, keys).count() == 0


def test_published_messages_are_in_order_within_their_slice(spark, tmp_path):
    rows = [position(driver, seconds, driver) for seconds in (95, 5, 61, 29, 31, 2, 89) for driver in (4, 7)]
    sent = publish.publish_messages(spark.createDataFrame(rows, POSITIONS_SCHEMA).repartition(5),
                                    spark.createDataFrame([sample(4, 3, 300)], CAR_SCHEMA), at(0), at(120))
    publish.write_messages_to_folder(sent, f"{tmp_path}/topics")
    slices = {}
    for file in sorted(tmp_path.glob("topics/topic=position_topic/*.parquet")):
        for row in pq.ParquetFile(file).read().to_pylist():  # in the order of the file
            slices.setdefault(row["slice_end"], []).append((file.name, row["date"]))
    assert sum(map(len, slices.values())) == len(rows) and len(slices) == 4
    assert all(found == sorted(found) and len({name for name, _ in found}) == 1 for found in slices.values())
