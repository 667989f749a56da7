"""Stored timing tables, one Parquet data set per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

STORED_TABLES = (
    "meetings", "sessions", "drivers", "laps", "stints", "pit", "positions",
    "car_data", "ingestion_logs", "api_responses", "topic_messages",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table. Columns are pruned and filters pushed into the
    Parquet scan by the optimizer, so callers select only what they use."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType) -> DataFrame:
    """Read one stored table as a stream, be it a single file or a folder of files.

    The braces make the path a pattern with one match: a stream takes no plain path
    of a file."""
    return spark.readStream.schema(schema).parquet(f"{tables_dir.rstrip('/')}/{{{name}.parquet}}")


class Tables:
    """Lazy accessor: ``Tables(spark, d).laps`` reads ``d/laps.parquet``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
