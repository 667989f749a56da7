"""Per-lap feature table and the next-lap-time training set.

The feature table has one row per lap that lies inside a tyre stint, with the
tyre, laps on it, pit activity on the lap, lap-to-lap deltas, running time,
race position and gap to the leader. Everything is one lazy plan: joins and
windows are keyed on (session, driver) wherever the rule allows, so the
optimizer can keep one partitioning through consecutive steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from gridwalk.functions.times import parse_instant, seconds_between, utc_wall_clock
from gridwalk.operators.laps import LAPS_ONE_PER_KEY_CTE, one_row_per_lap
from gridwalk.operators.stints import distinct_stints, resolve_overlaps, stint_candidates

K = ["session_key", "driver_number"]
LAP_KEY = K + ["lap_number"]

FEATURE_COLUMNS = [
    ("date", "timestamp"), ("circuit_key", "string"), ("session_key", "string"),
    ("driver_number", "int"), ("lap_number", "int"), ("current_lap_time", "double"),
    ("race_percentage_completed", "double"), ("current_tire", "string"),
    ("laps_on_current_tire", "int"), ("box_stops", "double"),
    ("previous_lap_time", "double"), ("lap_time_delta", "double"),
    ("accumulated_time", "double"), ("position_in_race", "int"),
    ("time_difference_with_leader", "double"), ("sector_1_time", "double"),
    ("sector_2_time", "double"), ("sector_3_time", "double"),
    ("box_stop_time", "double"), ("time_since_last_box_stop", "double"),
    ("session_type", "string"),
]


def dated_laps(laps: DataFrame, sessions: DataFrame) -> DataFrame:
    """One row per lap key with its start instant: the session start for lap 1,
    else the lap's own ``date_start``; plus the session's circuit and type.

    Laps are hash-partitioned by (session, driver) once; every later step of
    the feature plan (dedup, stint range join, per-driver windows) is keyed on
    a superset of those columns and reuses this partitioning."""
    one = one_row_per_lap(laps).select(
        *LAP_KEY, "date_start", "lap_duration",
        "duration_sector_1", "duration_sector_2", "duration_sector_3")
    sess = sessions.select(
        F.col("session_key").alias("_sk"), "circuit_key", "session_type",
        parse_instant("date_start").alias("_session_start"))
    # Sessions are a calendar-sized dimension: broadcast after a size check,
    # so the laps keep their (session, driver) partitioning.
    joined = one.join(sess, one["session_key"] == sess["_sk"], "left").drop("_sk")
    date = F.when(F.col("lap_number") == 1, F.col("_session_start")).otherwise(
        parse_instant("date_start"))
    return joined.withColumn("date", date).drop("date_start", "_session_start")


def pit_per_lap(pit: DataFrame) -> DataFrame:
    """Per lap: number of timed pit visits and the earliest timed duration.
    Pit rows are few per driver, so they are partitioned by (session, driver)
    like the laps and aggregated without a further shuffle."""
    timed = pit.where(F.col("pit_duration").isNotNull() & F.col("lap_number").isNotNull())
    return (timed.repartition(*K).groupBy(*LAP_KEY)
            .agg(F.count(F.lit(1)).cast("double").alias("box_stops"),
                 F.min(F.struct("date", "pit_duration"))["pit_duration"].alias("box_stop_time")))


def first_position(positions: DataFrame) -> DataFrame:
    """Each driver's earliest position record in a session (ties: smaller
    position). Combined map-side before the shuffle on (session, driver)."""
    return (positions.groupBy(*K)
            .agg(F.min(F.struct("date", "position"))["position"].alias("_first_position")))


def lap_features(laps: DataFrame, sessions: DataFrame, positions: DataFrame,
                 pit: DataFrame, stints: DataFrame) -> DataFrame:
    """The 21-column per-lap feature table, one row per lap key in a stint."""
    lapd = dated_laps(laps, sessions)

    # Each stint's start instant is the date of its first lap. The range join
    # already pairs every stint with all its laps, so the start is read from
    # those pairs (before overlaps are resolved) instead of a second pass
    # over the laps; all of it stays within the (session, driver) partitioning.
    candidates = stint_candidates(lapd, distinct_stints(stints),
                                  ["lap_start", "lap_end", "compound"], distinct=False)
    per_stint = Window.partitionBy(*K, "stint_number")
    candidates = candidates.withColumn(
        "stint_start", F.max(F.when(F.col("lap_number") == F.col("lap_start"), F.col("date")))
        .over(per_stint))
    assigned = resolve_overlaps(candidates)

    rows = (assigned
            .join(pit_per_lap(pit), LAP_KEY, "left")
            .join(first_position(positions), K, "left"))

    per_driver = Window.partitionBy(*K).orderBy("lap_number")
    running = per_driver.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole_driver = Window.partitionBy(*K)
    per_lap = Window.partitionBy("session_key", "lap_number")
    by_start = per_lap.orderBy(F.col("date").asc_nulls_last(), F.col("driver_number"))
    is_race = F.col("session_type") == "Race"

    previous = F.lag("lap_duration").over(per_driver)
    rank = F.row_number().over(by_start)
    leader = F.min("date").over(per_lap)

    out = rows.select(
        F.col("date"),
        F.col("circuit_key").cast("string").alias("circuit_key"),
        F.col("session_key").cast("string").alias("session_key"),
        F.col("driver_number").cast("int").alias("driver_number"),
        F.col("lap_number").cast("int").alias("lap_number"),
        F.col("lap_duration").alias("current_lap_time"),
        (F.col("lap_number") * 100.0 / F.max("lap_number").over(whole_driver))
        .alias("race_percentage_completed"),
        F.col("compound").alias("current_tire"),
        (F.col("lap_number") - F.col("lap_start") + 1).cast("int").alias("laps_on_current_tire"),
        F.coalesce(F.col("box_stops"), F.lit(0.0)).alias("box_stops"),
        previous.alias("previous_lap_time"),
        (F.col("lap_duration") - previous).alias("lap_time_delta"),
        F.sum("lap_duration").over(running).alias("accumulated_time"),
        F.when(is_race, F.when(F.col("lap_number") == 1, F.col("_first_position"))
               .otherwise(rank)).cast("int").alias("position_in_race"),
        F.when(is_race, F.when(F.col("lap_number") == 1, F.lit(0.0))
               .otherwise(seconds_between(F.col("date"), leader)))
        .alias("time_difference_with_leader"),
        F.col("duration_sector_1").alias("sector_1_time"),
        F.col("duration_sector_2").alias("sector_2_time"),
        F.col("duration_sector_3").alias("sector_3_time"),
        F.col("box_stop_time"),
        seconds_between(F.col("date"), F.col("stint_start")).alias("time_since_last_box_stop"),
        F.col("session_type"),
    )
    return out.select(*[F.col(n).cast(t).alias(n) for n, t in FEATURE_COLUMNS])


def append_features(features: DataFrame, path: str) -> DataFrame:
    """Append feature rows to the stored feature table, only for lap keys it
    does not hold yet, so a rerun adds no duplicates."""
    from gridwalk.plans.loading import append_new_rows
    return append_new_rows(features, path, ["session_key", "driver_number", "lap_number"])


def drop_slow_laps(features: DataFrame, factor: float = 1.20) -> DataFrame:
    """Keep rows within ``factor`` times the driver's best at that circuit in
    that year; the bound itself stays, NULLs drop.

    The best is a window minimum over (circuit, year, driver), so the feature
    plan is computed once rather than once for the rows and again for an
    aggregate joined back. Such a group holds the laps one car runs at one
    circuit in one season, which is physically bounded."""
    keyed = features.withColumn("_year", F.year(utc_wall_clock("date")))
    keyed = keyed.where(F.col("circuit_key").isNotNull() & F.col("_year").isNotNull()
                        & F.col("driver_number").isNotNull()
                        & F.col("current_lap_time").isNotNull())
    group = Window.partitionBy("circuit_key", "_year", "driver_number")
    best = keyed.withColumn("best_lap_time", F.min("current_lap_time").over(group))
    kept = best.where(F.col("current_lap_time") <= F.lit(factor) * F.col("best_lap_time"))
    return kept.drop("_year")


def next_lap_label(df: DataFrame) -> DataFrame:
    """``next_lap_time``: the following row's lap time (by lap number, same
    driver and session) when its tyre-lap count is exactly one higher."""
    w = Window.partitionBy("session_key", "driver_number").orderBy("lap_number")
    follows = F.lead("laps_on_current_tire").over(w) == F.col("laps_on_current_tire") + 1
    return df.withColumn("next_lap_time",
                         F.when(follows, F.lead("current_lap_time").over(w)))


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows with every lap-time input present and a known tyre."""
    return df.where(
        F.col("current_lap_time").isNotNull() & F.col("previous_lap_time").isNotNull()
        & F.col("lap_time_delta").isNotNull() & F.col("accumulated_time").isNotNull()
        & F.col("current_tire").isNotNull() & (F.col("current_tire") != "TEST_UNKNOWN"))


def training_set(features: DataFrame, factor: float = 1.20) -> DataFrame:
    """Next-lap-time training rows: slow laps, incomplete rows and unknown
    tyres dropped in that order, then labelled; unlabelled rows drop."""
    fast = drop_slow_laps(features, factor).drop("best_lap_time")
    labelled = next_lap_label(complete_rows(fast))
    return labelled.where(F.col("next_lap_time").isNotNull()).select(
        *[n for n, _ in FEATURE_COLUMNS], "next_lap_time")


def slow_lap_report(features: DataFrame, factor: float = 1.20) -> DataFrame:
    """Kept rows with the driver's best at that circuit and year, and the ratio."""
    kept = drop_slow_laps(features, factor)
    return kept.select("session_key", "driver_number", "lap_number", "circuit_key",
                       "current_lap_time", "best_lap_time",
                       (F.col("current_lap_time") / F.col("best_lap_time")).alias("ratio"))


# --- the same results stated in SQL (DuckDB, stored tables as views) ----------
LAP_FEATURES_CTE = LAPS_ONE_PER_KEY_CTE + """,
sess AS (SELECT session_key, circuit_key, session_type,
                try_cast(trim(date_start) AS TIMESTAMPTZ) AS s_start FROM sessions),
ld AS (
  SELECT l.session_key, l.driver_number, l.lap_number, l.lap_duration,
         l.duration_sector_1, l.duration_sector_2, l.duration_sector_3,
         s.circuit_key, s.session_type,
         timezone('UTC', CASE WHEN l.lap_number = 1 THEN s.s_start
                              ELSE try_cast(trim(l.date_start) AS TIMESTAMPTZ) END) AS date
  FROM laps1 l LEFT JOIN sess s ON s.session_key = l.session_key),
st AS (SELECT DISTINCT * FROM stints),
asg AS (
  SELECT * EXCLUDE (srn) FROM (
    SELECT ld.*, st.stint_number, st.lap_start, st.compound,
           row_number() OVER (PARTITION BY ld.session_key, ld.driver_number, ld.lap_number
                              ORDER BY st.stint_number DESC) AS srn
    FROM ld JOIN st ON st.session_key = ld.session_key AND st.driver_number = ld.driver_number
                   AND ld.lap_number >= st.lap_start AND ld.lap_number <= st.lap_end)
  WHERE srn = 1),
pitl AS (
  SELECT session_key, driver_number, lap_number, CAST(count(*) AS DOUBLE) AS box_stops,
         arg_min(pit_duration, date) AS box_stop_time
  FROM pit WHERE pit_duration IS NOT NULL AND lap_number IS NOT NULL
  GROUP BY session_key, driver_number, lap_number),
fp AS (
  SELECT session_key, driver_number, position AS first_position FROM (
    SELECT *, row_number() OVER (PARTITION BY session_key, driver_number
                                 ORDER BY date, position) AS r FROM positions)
  WHERE r = 1),
frows AS (
  SELECT a.*, ss.date AS stint_start, p.box_stops, p.box_stop_time, f.first_position
  FROM asg a
  LEFT JOIN ld ss ON ss.session_key = a.session_key AND ss.driver_number = a.driver_number
                 AND ss.lap_number = a.lap_start
  LEFT JOIN pitl p ON p.session_key = a.session_key AND p.driver_number = a.driver_number
                  AND p.lap_number = a.lap_number
  LEFT JOIN fp f ON f.session_key = a.session_key AND f.driver_number = a.driver_number),
features AS (
  SELECT date,
         CAST(circuit_key AS VARCHAR) AS circuit_key,
         CAST(session_key AS VARCHAR) AS session_key,
         driver_number, lap_number,
         lap_duration AS current_lap_time,
         lap_number * 100.0 / max(lap_number) OVER (PARTITION BY session_key, driver_number)
           AS race_percentage_completed,
         compound AS current_tire,
         CAST(lap_number - lap_start + 1 AS INTEGER) AS laps_on_current_tire,
         coalesce(box_stops, 0.0) AS box_stops,
         lag(lap_duration) OVER w AS previous_lap_time,
         lap_duration - lag(lap_duration) OVER w AS lap_time_delta,
         sum(lap_duration) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS accumulated_time,
         CAST(CASE WHEN session_type = 'Race' THEN
              CASE WHEN lap_number = 1 THEN first_position
                   ELSE row_number() OVER (PARTITION BY session_key, lap_number
                                           ORDER BY date ASC NULLS LAST, driver_number) END
              END AS INTEGER) AS position_in_race,
         CASE WHEN session_type = 'Race' THEN
              CASE WHEN lap_number = 1 THEN 0.0
                   ELSE (epoch_us(date) - epoch_us(min(date) OVER (PARTITION BY session_key,
                                                                   lap_number))) / 1e6 END
              END AS time_difference_with_leader,
         duration_sector_1 AS sector_1_time, duration_sector_2 AS sector_2_time,
         duration_sector_3 AS sector_3_time, box_stop_time,
         (epoch_us(date) - epoch_us(stint_start)) / 1e6 AS time_since_last_box_stop,
         session_type
  FROM frows
  WINDOW w AS (PARTITION BY session_key, driver_number ORDER BY lap_number))"""

LAP_FEATURES_SQL = f"WITH {LAP_FEATURES_CTE}\nSELECT * FROM features\n"

# Slow-lap filter at 1.20 x the best per (circuit, year, driver).
SLOW_LAP_CTE = LAP_FEATURES_CTE + """,
best AS (
  SELECT circuit_key, year(date) AS y, driver_number, min(current_lap_time) AS best_lap_time
  FROM features
  WHERE current_lap_time IS NOT NULL AND circuit_key IS NOT NULL AND date IS NOT NULL
  GROUP BY circuit_key, year(date), driver_number),
fast AS (
  SELECT f.*, b.best_lap_time FROM features f
  JOIN best b ON b.circuit_key = f.circuit_key AND b.y = year(f.date)
             AND b.driver_number = f.driver_number
  WHERE f.current_lap_time <= 1.2 * b.best_lap_time)"""

DROP_SLOW_LAPS_SQL = f"""
WITH {SLOW_LAP_CTE}
SELECT session_key, driver_number, lap_number, circuit_key, current_lap_time, best_lap_time,
       current_lap_time / best_lap_time AS ratio
FROM fast
"""

TRAINING_SET_CTE = SLOW_LAP_CTE + """,
complete AS (
  SELECT * EXCLUDE (best_lap_time) FROM fast
  WHERE current_lap_time IS NOT NULL AND previous_lap_time IS NOT NULL
    AND lap_time_delta IS NOT NULL AND accumulated_time IS NOT NULL
    AND current_tire IS NOT NULL AND current_tire <> 'TEST_UNKNOWN'),
labelled AS (
  SELECT *, CASE WHEN lead(laps_on_current_tire) OVER w = laps_on_current_tire + 1
                 THEN lead(current_lap_time) OVER w END AS next_lap_time
  FROM complete
  WINDOW w AS (PARTITION BY session_key, driver_number ORDER BY lap_number)),
training AS (SELECT * FROM labelled WHERE next_lap_time IS NOT NULL)"""

TRAINING_SET_SQL = f"WITH {TRAINING_SET_CTE}\nSELECT * FROM training\n"
