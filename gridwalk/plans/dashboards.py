"""Dashboard tables: session roster, best laps, best-lap speed traces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from gridwalk.operators.laps import best_laps
from gridwalk.operators.telemetry import best_lap_speed_trace
from gridwalk.sources.load_store import commit_entries, committed_entries

_MARK = "table_name string, version string"

ROSTER_COLUMNS = ["year", "meeting_key", "session_key", "location", "session_name",
                  "driver_number", "broadcast_name"]


def session_roster(sessions: DataFrame, drivers: DataFrame) -> DataFrame:
    """Every session with the drivers entered in it (inner join; one row per
    (session, driver), repeated roster rows counted once)."""
    roster = (drivers.select("session_key", "driver_number", "broadcast_name")
              .dropDuplicates(["session_key", "driver_number"]))
    sess = sessions.select("session_key", "year", "meeting_key", "location", "session_name")
    return sess.join(roster, "session_key", "inner").select(*ROSTER_COLUMNS)


def dashboard_tables(sessions: DataFrame, drivers: DataFrame, laps: DataFrame,
                     car_data: DataFrame) -> dict[str, DataFrame]:
    best = best_laps(laps)
    return {
        "sessions": session_roster(sessions, drivers),
        "best_laps": best,
        "best_lap_speed": best_lap_speed_trace(best, car_data),
    }


def rebuild_dashboard_tables(spark: SparkSession, tables: dict[str, DataFrame], location: str,
                             version: str | None = None) -> DataFrame:
    """Recreate each typed dashboard table as a new version.

    Each table is a Parquet data set partitioned by ``version``; a rebuild
    appends a complete new version and never deletes earlier ones. A mark,
    written after all tables, makes the version the one that is read; a rebuild
    that stops midway leaves no mark, so the last good version stays in place.
    Returns one row per table with the new version's row count.
    """
    import datetime as dt
    version = version or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    counts = []
    for name, df in tables.items():
        path = f"{location.rstrip('/')}/{name}"
        (df.withColumn("version", F.lit(version))
         .write.mode("append").partitionBy("version").parquet(path))
        written = spark.read.parquet(path).where(F.col("version") == version)
        counts.append(written.agg(F.count(F.lit(1)).alias("n_rows"))
                      .select(F.lit(name).alias("table_name"), "n_rows"))
    commit_entries(spark, _marks(location), _MARK, [(name, version) for name in tables])
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def _marks(location: str) -> str:
    return f"{location.rstrip('/')}/complete-versions"


def read_dashboard_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """The newest complete version of a dashboard table; the version filter
    prunes every other version's folder."""
    latest = max(m.version for m in committed_entries(spark, _marks(location), _MARK) if m.table_name == name)
    return spark.read.parquet(f"{location.rstrip('/')}/{name}").where(F.col("version") == latest).drop("version")


# --- the same results stated in SQL (DuckDB, stored tables as views) ----------
SESSION_ROSTER_SQL = """
SELECT s.year, s.meeting_key, s.session_key, s.location, s.session_name,
       d.driver_number, d.broadcast_name
FROM sessions s
JOIN (SELECT DISTINCT session_key, driver_number, broadcast_name FROM drivers) d
  ON d.session_key = s.session_key
"""
