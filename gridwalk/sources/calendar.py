"""The season's race calendar: a UTF-8 CSV file with a header row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from gridwalk.functions.times import offset_seconds, parse_instant

# Column layout of the calendar file, in file order.
CALENDAR_SCHEMA = StructType([
    StructField("session_key", LongType()), StructField("session_name", StringType()),
    StructField("date_start", StringType()), StructField("date_end", StringType()),
    StructField("gmt_offset", StringType()), StructField("session_type", StringType()),
    StructField("meeting_key", LongType()), StructField("location", StringType()),
    StructField("country_key", IntegerType()), StructField("country_code", StringType()),
    StructField("country_name", StringType()), StructField("circuit_key", IntegerType()),
    StructField("circuit_short_name", StringType()), StructField("year", IntegerType()),
])


def read_calendar_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read calendar CSV files with the declared schema (no inference pass):
    header row, UTF-8 (accented names kept), offsets such as ``-04:00:00``
    kept as text and also given in seconds, dates parsed with their offsets.
    Malformed lines keep their readable fields and NULL the rest."""
    raw = (spark.read.schema(CALENDAR_SCHEMA)
           .option("header", True).option("encoding", "UTF-8").option("mode", "PERMISSIVE")
           .csv(path))
    return raw.select(
        *CALENDAR_SCHEMA.fieldNames(),
        parse_instant("date_start").alias("start_utc"),
        parse_instant("date_end").alias("end_utc"),
        offset_seconds("gmt_offset").alias("gmt_offset_seconds"))


def write_calendar_csv(df: DataFrame, path: str) -> None:
    """Write rows in the calendar layout as CSV files with a header."""
    (df.select(*[F.col(c).cast(t.dataType) for c, t in
                 zip(CALENDAR_SCHEMA.fieldNames(), CALENDAR_SCHEMA.fields)])
     .write.option("header", True).option("encoding", "UTF-8").mode("errorifexists").csv(path))
