"""Day-partitioned time series, so time-range reads touch only matching days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from gridwalk.functions.times import utc_wall_clock


def utc_day(ts: str = "date"):
    return F.to_date(utc_wall_clock(ts))


def write_by_day(df: DataFrame, path: str, ts: str = "date", mode: str = "errorifexists") -> None:
    """Write every row (repeats included) partitioned by the UTC calendar day
    of ``ts``. Rows are clustered by day first so each task writes few
    day folders instead of one small file per (task, day)."""
    with_day = df.withColumn("day", utc_day(ts))
    (with_day.repartitionByRange("day", ts)
     .sortWithinPartitions("day", ts)
     .write.mode(mode).partitionBy("day").parquet(path))


def read_days(spark: SparkSession, path: str, first_day, last_day) -> DataFrame:
    """Read a day range; the filter on the partition column prunes folders."""
    df = spark.read.parquet(path)
    return df.where((F.col("day") >= F.lit(first_day)) & (F.col("day") <= F.lit(last_day)))


def day_report(df: DataFrame, ts: str = "date") -> DataFrame:
    return (df.groupBy("day").agg(F.count(F.lit(1)).alias("n_rows"),
                                  F.min(ts).alias("first_sample"),
                                  F.max(ts).alias("last_sample"))
            .select(F.col("day").cast("date").alias("day"), "n_rows", "first_sample", "last_sample"))


# --- the same results stated in SQL (DuckDB, stored tables as views) ----------
PARTITION_TIME_SERIES_SQL = """
SELECT CAST(timezone('UTC', date) AS DATE) AS day, count(*) AS n_rows,
       timezone('UTC', min(date)) AS first_sample, timezone('UTC', max(date)) AS last_sample
FROM car_data GROUP BY 1
"""
