"""Telemetry stored in buckets by session, driver and minute.

Placing samples in laps joins on just these columns. Stored so, the samples are
shuffled once, when they are written, and never again; the minute spreads a driver
with very many samples over all buckets.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridwalk.operators.telemetry import BIN, K, with_bin
from gridwalk.sources.load_store import commit_entries, committed_entries

BUCKETS = 200
_LAYOUT = "columns string, buckets int"


def table_name(location: str) -> str:
    """The name under which Spark knows the store at a location."""
    return f"telemetry_{hashlib.sha1(location.rstrip("/").encode()).hexdigest()[:16]}"


def append_telemetry(samples: DataFrame, location: str, buckets: int = BUCKETS) -> DataFrame:
    """Add samples to the store at ``location`` and return all that it holds.

    A store keeps the number of buckets it began with. For 100 TB take some tens
    of thousands, so that a bucket fits into a task's memory."""
    spark, location = samples.sparkSession, location.rstrip("/")
    rows = with_bin(samples)
    found = committed_entries(spark, f"{location}/layout", _LAYOUT)
    if not found:
        commit_entries(spark, f"{location}/layout", _LAYOUT, [(rows.schema.json(), buckets)])
    else:
        buckets = found[0].buckets
        read_telemetry(spark, location)
    (rows.repartition(buckets, *K, BIN).write.mode("append").format("parquet").bucketBy(buckets, *K, BIN)
     .option("path", f"{location}/samples").saveAsTable(table_name(location)))
    return read_telemetry(spark, location)


def read_telemetry(spark: SparkSession, location: str) -> DataFrame:
    """The stored samples. A session that did not write them is told their layout
    first, from what the store says about itself."""
    location = location.rstrip("/")
    name = table_name(location)
    if not spark.catalog.tableExists(name):
        (layout,) = committed_entries(spark, f"{location}/layout", _LAYOUT)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in StructType.fromJson(json.loads(layout.columns)))
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({', '.join([*K, BIN])}) "
                  f"INTO {layout.buckets} BUCKETS LOCATION '{location}/samples'")
    return spark.table(name)
