"""Tables that grow by whole loads, with a manifest of the loads that are complete.

A load writes its rows, its rejected records and the next ledger to folders of its
own. One manifest entry, written last, makes all of them visible at once. What a
load left behind that stopped midway is never read, and the next load writes those
rows again.
"""

from __future__ import annotations

import datetime as dt
import functools
import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from gridwalk.sources.by_session import by_session_writer

_ENTRY = "load string, table_name string, columns string, by_session boolean"


def committed_entries(spark: SparkSession, manifest: str, schema: str) -> list:
    """All rows of a manifest folder; none if nothing was committed yet."""
    try:
        return spark.read.schema(schema).parquet(manifest).collect()
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def commit_entries(spark: SparkSession, manifest: str, schema: str, rows: list[tuple]) -> None:
    """Add rows to a manifest in one file, which is there whole or not at all."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(manifest)


class LoadStore:
    """The tables that loads have written below ``location``.

    One load may write at a time; readers need not wait. The manifest has one row
    for each table of each load.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location.rstrip("/")

    def _read(self, entries: list) -> DataFrame | None:
        if not entries:
            return None
        table, layout = entries[-1].table_name, StructType.fromJson(json.loads(entries[-1].columns))
        reader = self.spark.read.schema(layout).option("basePath", f"{self.location}/{table}")
        # Spark reads folders with and without parts only apart from each other.
        alike = [[f"{self.location}/{table}/load={e.load}" for e in entries if e.by_session == k] for k in (True, False)]
        parts = [reader.parquet(*paths).select(*layout.fieldNames()) for paths in alike if paths]
        return functools.reduce(DataFrame.unionByName, parts)

    def _entries(self, table: str) -> list:
        entries = committed_entries(self.spark, f"{self.location}/manifest", _ENTRY)
        return sorted((e for e in entries if e.table_name == table), key=lambda e: e.load)

    def read(self, table: str) -> DataFrame | None:
        """All rows that complete loads have added to a table; None before the first."""
        return self._read(self._entries(table))

    def read_newest(self, table: str) -> DataFrame | None:
        """A table that each load writes anew, as the last complete one left it."""
        return self._read(self._entries(table)[-1:])

    def with_newest(self, first: DataFrame, table: str) -> DataFrame:
        """Like ``read_newest``, with the table to take before the first load."""
        newest = self.read_newest(table)
        return first if newest is None else newest

    def with_stored(self, stored: DataFrame | None, table: str) -> DataFrame | None:
        """A stored table together with what loads have added to it."""
        added = self.read(table)
        if stored is None or added is None:
            return added if stored is None else stored
        # Stored columns keep their types and order.
        return stored.unionByName(added.select(*[F.col(f.name).cast(f.dataType) for f in stored.schema.fields]))

    def write(self, tables: dict[str, DataFrame], by_session: tuple[str, ...] = ()) -> dict[str, DataFrame]:
        """Write one load and return its rows. Tables named in ``by_session`` are
        laid out in a folder for each session."""
        load = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        entries = []
        for name, rows in tables.items():
            writer = by_session_writer(rows) if name in by_session else rows.write
            writer.parquet(f"{self.location}/{name}/load={load}")
            entries.append((load, name, rows.schema.json(), name in by_session))
        commit_entries(self.spark, f"{self.location}/manifest", _ENTRY, entries)
        written = committed_entries(self.spark, f"{self.location}/manifest", _ENTRY)
        return {e.table_name: self._read([e]) for e in written if e.load == load}

