"""Lap records: one row per lap key, typed columns, lap intervals, best laps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from gridwalk.functions.text import strip_space
from gridwalk.functions.times import parse_instant
from gridwalk.operators.rows import first_by_order, nulls_last

K = ["session_key", "driver_number"]
LAP_KEY = ["session_key", "driver_number", "lap_number"]

LAP_COLUMNS = [
    "driver_number", "session_key", "meeting_key", "i1_speed", "i2_speed", "st_speed",
    "date_start", "lap_duration", "is_pit_out_lap", "duration_sector_1",
    "duration_sector_2", "duration_sector_3", "segments_sector_1",
    "segments_sector_2", "segments_sector_3", "lap_number",
]


def one_row_per_lap(laps: DataFrame) -> DataFrame:
    """Resolve repeated lap keys: exact repeats count once, differing rows keep
    the least ``lap_duration`` (NULLs last). Remaining ties (same duration,
    other columns differ) go to the smallest values of the other columns in
    table order, so every job picks the same row. Pass whole lap rows so that
    all jobs resolve a key identically.

    Rows are hash-partitioned by (session, driver) first: repeated keys are
    rare, so little is lost by skipping a map-side combine, and every
    consumer (per-driver windows, stint joins) then reuses this partitioning
    instead of shuffling the laps again."""
    laps = laps.repartition(*K)
    canonical = [c for c in LAP_COLUMNS if c in laps.columns]
    extra = [c for c in laps.columns if c not in LAP_COLUMNS]
    rest = [c for c in canonical + extra if c not in LAP_KEY and c != "lap_duration"]
    order = nulls_last("lap_duration") + [F.col(c) for c in rest]
    out = first_by_order(laps, LAP_KEY, order, columns=["lap_duration"] + rest)
    return out.select(*laps.columns)


def pit_out_flag(text) -> "F.Column":
    t = F.lower(strip_space(text))
    return F.when(t == "true", True).when(t == "false", False)


def clean_laps(laps: DataFrame) -> DataFrame:
    """Typed, one-row-per-lap records: instants parsed with their offsets,
    the out-lap flag as boolean; no row dropped for NULL values."""
    one = one_row_per_lap(laps)
    return one.select(
        *[parse_instant("date_start").alias("date_start") if c == "date_start"
          else pit_out_flag("is_pit_out_lap").alias("is_pit_out_lap") if c == "is_pit_out_lap"
          else F.col(c) for c in LAP_COLUMNS]
    )


def lap_intervals(laps: DataFrame) -> DataFrame:
    """Every lap with its parsed start and the next lap's start.

    Per (session, driver), laps are ordered by start instant (NULLs last) then
    lap number; a lap spans ``[date_start, next_date_start)``. The window is
    partitioned by driver and session, whose lap count is physically bounded.
    """
    one = one_row_per_lap(laps).select("session_key", "driver_number", "meeting_key",
                                       "lap_number", "date_start", "lap_duration")
    typed = one.withColumn("date_start", parse_instant("date_start"))
    w = Window.partitionBy(*K).orderBy(F.col("date_start").asc_nulls_last(),
                                       F.col("lap_number").asc())
    return typed.withColumn("next_date_start", F.lead("date_start").over(w))


def best_laps(laps: DataFrame) -> DataFrame:
    """Each driver's fastest lap per session, with the next lap's start as its
    end. Durations order NULLs last; ties go to the lower lap number; a driver
    with only untimed laps still gets a row."""
    spans = lap_intervals(laps)
    best = first_by_order(
        spans, K,
        nulls_last("lap_duration") + [F.col("lap_number")],
        columns=["meeting_key", "lap_number", "date_start", "next_date_start", "lap_duration"],
    )
    return best.select("driver_number", "session_key", "meeting_key", "lap_number",
                       "date_start", "next_date_start", "lap_duration")


# --- the same results stated in SQL (DuckDB, stored tables as views) ----------
# One row per lap key: least lap_duration (NULLs last), remaining ties by the
# other columns in table order, NULLs first, as ``one_row_per_lap`` chooses.
LAPS_ONE_PER_KEY_CTE = """
laps1 AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY session_key, driver_number, lap_number
      ORDER BY lap_duration ASC NULLS LAST, meeting_key ASC NULLS FIRST,
               i1_speed ASC NULLS FIRST, i2_speed ASC NULLS FIRST, st_speed ASC NULLS FIRST,
               date_start ASC NULLS FIRST, is_pit_out_lap ASC NULLS FIRST,
               duration_sector_1 ASC NULLS FIRST, duration_sector_2 ASC NULLS FIRST,
               duration_sector_3 ASC NULLS FIRST, segments_sector_1 ASC NULLS FIRST,
               segments_sector_2 ASC NULLS FIRST, segments_sector_3 ASC NULLS FIRST) AS rn
    FROM laps) WHERE rn = 1)"""

CLEAN_LAPS_SQL = f"""
WITH {LAPS_ONE_PER_KEY_CTE}
SELECT driver_number, session_key, meeting_key, i1_speed, i2_speed, st_speed,
       timezone('UTC', try_cast(trim(date_start) AS TIMESTAMPTZ)) AS date_start,
       lap_duration,
       CASE lower(trim(is_pit_out_lap)) WHEN 'true' THEN true WHEN 'false' THEN false END
         AS is_pit_out_lap,
       duration_sector_1, duration_sector_2, duration_sector_3,
       segments_sector_1, segments_sector_2, segments_sector_3, lap_number
FROM laps1
"""

# Every lap with its parsed start and the next lap's start (per driver and
# session by start, NULLs last, then lap number).
LAP_SPANS_CTE = LAPS_ONE_PER_KEY_CTE + """,
spans AS (
  SELECT session_key, driver_number, meeting_key, lap_number, lap_duration, date_start,
         lead(date_start) OVER (PARTITION BY session_key, driver_number
                                ORDER BY date_start ASC NULLS LAST, lap_number) AS next_date_start
  FROM (SELECT session_key, driver_number, meeting_key, lap_number, lap_duration,
               timezone('UTC', try_cast(trim(date_start) AS TIMESTAMPTZ)) AS date_start
        FROM laps1)),
best AS (
  SELECT * EXCLUDE (b) FROM (
    SELECT *, row_number() OVER (PARTITION BY session_key, driver_number
                                 ORDER BY lap_duration ASC NULLS LAST, lap_number) AS b
    FROM spans) WHERE b = 1)"""

BEST_LAPS_SQL = f"""
WITH {LAP_SPANS_CTE}
SELECT driver_number, session_key, meeting_key, lap_number, date_start, next_date_start,
       lap_duration
FROM best
"""
