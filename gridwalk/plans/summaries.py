"""Session, stint, pit, position and telemetry summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from gridwalk.functions.codes import compound_code
from gridwalk.functions.times import offset_seconds, parse_instant, seconds_between, shift_seconds, utc_wall_clock
from gridwalk.operators.laps import LAPS_ONE_PER_KEY_CTE, one_row_per_lap
from gridwalk.operators.stints import assign_stints, distinct_stints
from gridwalk.plans.features import TRAINING_SET_CTE

K = ["session_key", "driver_number"]


def parse_session_times(sessions: DataFrame) -> DataFrame:
    """Typed calendar: start and end instants, duration in minutes and the
    local start (UTC start shifted by the session's offset, without zone)."""
    start = parse_instant("date_start")
    end = parse_instant("date_end")
    offset = offset_seconds("gmt_offset")
    return sessions.select(
        "session_key", "meeting_key", "session_type", "session_name",
        start.alias("start_utc"), end.alias("end_utc"),
        (seconds_between(end, start) / 60.0).alias("duration_minutes"),
        utc_wall_clock(shift_seconds(start, offset)).alias("local_start"),
    )


def final_positions(positions: DataFrame) -> DataFrame:
    """Each driver's last recorded position per session (latest date; ties on
    date: smaller position) and the number of distinct position records."""
    # One hash partitioning on (session, driver) serves both the removal of
    # repeated rows and the per-driver aggregate: a driver's position changes
    # in one session are few.
    distinct = positions.select(*K, "date", "position").repartition(*K).dropDuplicates()
    # Sort key for "latest date, then smallest position" as an ascending min.
    last = F.min(F.struct((-F.unix_micros("date")).alias("neg_t"), F.col("position"),
                          F.col("date")))
    return (distinct.groupBy(*K)
            .agg(last.alias("_last"), F.count(F.lit(1)).alias("n_changes"))
            .select("session_key", "driver_number", F.col("_last.position").alias("position"),
                    F.col("_last.date").alias("last_change"), "n_changes"))


def stint_pace(laps: DataFrame, stints: DataFrame) -> DataFrame:
    """Laps run, timed laps, best and mean lap time per stint."""
    one = one_row_per_lap(laps).select(*K, "lap_number", "lap_duration")
    assigned = assign_stints(one, stints, ["compound"])
    return (assigned.groupBy(*K, "stint_number")
            .agg(F.max("compound").alias("compound"),
                 F.count(F.lit(1)).alias("n_laps"),
                 F.count("lap_duration").alias("n_timed"),
                 F.min("lap_duration").alias("best_lap"),
                 F.avg("lap_duration").alias("mean_lap"))
            .select("session_key", "driver_number", "stint_number", "compound",
                    "n_laps", "n_timed", "best_lap", "mean_lap"))


def pit_stop_summary(pit: DataFrame) -> DataFrame:
    """Pit-lane visits per driver and session."""
    return (pit.groupBy(*K)
            .agg(F.count(F.lit(1)).alias("n_visits"),
                 F.count("pit_duration").alias("n_timed"),
                 F.sum("pit_duration").alias("total_pit_time"),
                 F.min("pit_duration").alias("shortest_pit_time"),
                 F.min("date").alias("first_visit"))
            .select("session_key", "driver_number", "n_visits", "n_timed",
                    "total_pit_time", "shortest_pit_time", "first_visit"))


def compound_codes(stints: DataFrame) -> DataFrame:
    """Each stint's compound with its numeric code."""
    return distinct_stints(stints).select(
        "session_key", "driver_number", "stint_number", "compound",
        compound_code("compound").alias("compound_code"))


def best_lap_by_circuit_year(laps: DataFrame, sessions: DataFrame) -> DataFrame:
    """Fastest lap per (circuit, season, driver) over all session types."""
    timed = (laps.where(F.col("lap_duration").isNotNull())
             .select(*K, "lap_number", "lap_duration"))
    sess = sessions.select("session_key", "circuit_key", "year")
    joined = timed.join(sess, "session_key", "inner")
    return (joined.groupBy("circuit_key", "year", "driver_number")
            .agg(F.min("lap_duration").alias("best_lap"),
                 F.count_distinct("session_key", "lap_number").alias("n_timed_laps")))


def lap_time_quantiles(laps: DataFrame, sessions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile lap times per circuit and
    session type (relative rank error about 1/accuracy), from one
    mergeable-sketch aggregate; n is exact."""
    per_key = (laps.where(F.col("lap_duration").isNotNull())
               .groupBy(*K, "lap_number").agg(F.min("lap_duration").alias("t")))
    sess = sessions.select("session_key", "circuit_key", "session_type")
    joined = per_key.join(sess, "session_key", "inner")
    q = F.percentile_approx("t", [0.1, 0.5, 0.9], accuracy)
    return (joined.groupBy("circuit_key", "session_type")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("circuit_key", "session_type", "n",
                    F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p90")))


def speed_quantiles_by_circuit(car_data: DataFrame, sessions: DataFrame,
                               accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile speed per circuit over distinct
    samples; n and max_speed are exact."""
    samples = car_data.select("session_key", "driver_number", "date", "speed").dropDuplicates(
        ["session_key", "driver_number", "date"])
    sess = sessions.select("session_key", "circuit_key")
    joined = samples.join(sess, "session_key", "inner")
    q = F.percentile_approx("speed", [0.5, 0.95], accuracy)
    return (joined.groupBy("circuit_key")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"), F.max("speed").alias("max_speed"))
            .select("circuit_key", "n", F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p95"), "max_speed"))


def race_sessions(sessions: DataFrame) -> DataFrame:
    return sessions.where(F.col("session_name") == "Race")


def time_chunks(sessions: DataFrame, drivers: DataFrame, step_minutes: int = 10) -> DataFrame:
    """Ten-minute fetch windows per race driver: starts at date_start + k*step
    while the start is <= date_end."""
    races = race_sessions(sessions).select(
        "session_key", parse_instant("date_start").alias("s"), parse_instant("date_end").alias("e"))
    races = races.where(F.col("s").isNotNull() & F.col("e").isNotNull() & (F.col("s") <= F.col("e")))
    step = step_minutes * 60
    n = F.floor(seconds_between("e", "s") / step).cast("int")
    chunks = races.select("session_key", "s", F.explode(F.sequence(F.lit(0), n)).alias("chunk_index"))
    roster = drivers.select("session_key", "driver_number").dropDuplicates()
    start = shift_seconds(F.col("s"), F.col("chunk_index") * step)
    return (chunks.join(roster, "session_key", "inner")
            .select("session_key", "driver_number", F.col("chunk_index").cast("int"),
                    start.alias("chunk_start"),
                    shift_seconds(start, F.lit(step)).alias("chunk_end")))


def pending_race_drivers(sessions: DataFrame, drivers: DataFrame, target: DataFrame) -> DataFrame:
    """Race roster entries with no row in the target table yet."""
    races = race_sessions(sessions).select("session_key", "meeting_key")
    roster = drivers.select("session_key", "driver_number").dropDuplicates()
    # Distinct (session, driver) pairs of the target, combined map-side, so
    # the anti join never shuffles the (large) target table itself.
    done = target.select("session_key", "driver_number").dropDuplicates()
    return (roster.join(races, "session_key", "inner")
            .join(done, ["session_key", "driver_number"], "left_anti")
            .select("meeting_key", "session_key", "driver_number"))


def tyre_index(training: DataFrame) -> DataFrame:
    """Tyre levels of the training set, most frequent first (ties by text)."""
    counts = training.groupBy("current_tire").agg(F.count(F.lit(1)).alias("n_rows"))
    # The aggregated level table has a handful of rows (one per compound
    # text), so ranking it in one ordered window is cheap.
    w = Window.orderBy(F.col("n_rows").desc(), F.col("current_tire").asc())
    return counts.withColumn("tyre_index", (F.row_number().over(w) - 1).cast("int"))


def tyre_one_hot(training: DataFrame) -> DataFrame:
    """Each training row's tyre index and one-hot vector with the last level
    dropped (the level with the highest index is all zeros)."""
    levels = (tyre_index(training)
              .withColumn("L", F.count(F.lit(1)).over(Window.partitionBy()))
              .select("current_tire", "tyre_index", "L"))
    rows = training.select("session_key", "driver_number", "lap_number", "current_tire")
    joined = rows.join(levels, "current_tire", "inner")
    vec = F.transform(F.sequence(F.lit(0), F.col("L") - 2),
                      lambda i: F.when(i == F.col("tyre_index"), 1.0).otherwise(0.0))
    vec = F.when(F.col("L") > 1, vec).otherwise(F.array().cast("array<double>"))
    return joined.select("session_key", "driver_number", "lap_number", "current_tire",
                         "tyre_index", vec.alias("tyre_vector"))


def tyre_levels(training: DataFrame) -> list[str]:
    """Distinct tyre texts in index order. The level set is bounded by the
    number of compounds, so bringing it to the driver to name columns is safe
    (as ``pivot`` does)."""
    return [r["current_tire"] for r in
            tyre_index(training).orderBy("tyre_index").select("current_tire").collect()]


def dummy_columns(levels: list[str], col: str = "current_tire") -> list:
    """One 0/1 column expression ``tire_<level>`` per level."""
    return [F.when(F.col(col) == lv, 1).otherwise(0).cast("int").alias(f"tire_{lv}")
            for lv in levels]


def tyre_dummy_columns(training: DataFrame, levels: list[str] | None = None) -> DataFrame:
    """One 0/1 column ``tire_<level>`` per tyre level, none dropped."""
    levels = tyre_levels(training) if levels is None else levels
    return training.select("session_key", "driver_number", "lap_number", "current_tire",
                           *dummy_columns(levels))


# --- the same results stated in SQL (DuckDB, stored tables as views) ----------
OFFSET_PATTERN_SQL = r"'^([+-]?)(\d{1,2}):(\d{2}):(\d{2})$'"

PARSE_SESSION_TIMES_SQL = f"""
WITH p AS (
  SELECT *, try_cast(trim(date_start) AS TIMESTAMPTZ) AS s,
         try_cast(trim(date_end) AS TIMESTAMPTZ) AS e,
         regexp_matches(trim(gmt_offset), {OFFSET_PATTERN_SQL}) AS ok,
         try_cast(regexp_extract(trim(gmt_offset), {OFFSET_PATTERN_SQL}, 2) AS INTEGER) AS hh,
         try_cast(regexp_extract(trim(gmt_offset), {OFFSET_PATTERN_SQL}, 3) AS INTEGER) AS mm,
         try_cast(regexp_extract(trim(gmt_offset), {OFFSET_PATTERN_SQL}, 4) AS INTEGER) AS ss,
         CASE WHEN regexp_extract(trim(gmt_offset), {OFFSET_PATTERN_SQL}, 1) = '-' THEN -1 ELSE 1 END
           AS sgn
  FROM sessions)
SELECT session_key, meeting_key, session_type, session_name,
       timezone('UTC', s) AS start_utc, timezone('UTC', e) AS end_utc,
       (epoch_us(e) - epoch_us(s)) / 1e6 / 60.0 AS duration_minutes,
       CASE WHEN ok AND mm < 60 AND ss < 60
            THEN timezone('UTC', s) + to_seconds(sgn * (hh * 3600 + mm * 60 + ss)) END
         AS local_start
FROM p
"""

FINAL_POSITIONS_SQL = """
WITH d AS (SELECT DISTINCT session_key, driver_number, date, position FROM positions),
r AS (SELECT *, row_number() OVER (PARTITION BY session_key, driver_number
                                   ORDER BY date DESC, position ASC) AS rn,
             count(*) OVER (PARTITION BY session_key, driver_number) AS n
      FROM d)
SELECT session_key, driver_number, position, timezone('UTC', date) AS last_change,
       n AS n_changes
FROM r WHERE rn = 1
"""

STINT_PACE_SQL = f"""
WITH {LAPS_ONE_PER_KEY_CTE},
st AS (SELECT DISTINCT * FROM stints),
j AS (
  SELECT l.session_key, l.driver_number, l.lap_number, l.lap_duration, st.stint_number,
         st.compound,
         row_number() OVER (PARTITION BY l.session_key, l.driver_number, l.lap_number
                            ORDER BY st.stint_number DESC) AS rn
  FROM laps1 l JOIN st ON st.session_key = l.session_key AND st.driver_number = l.driver_number
                      AND l.lap_number >= st.lap_start AND l.lap_number <= st.lap_end)
SELECT session_key, driver_number, stint_number, max(compound) AS compound,
       count(*) AS n_laps, count(lap_duration) AS n_timed, min(lap_duration) AS best_lap,
       avg(lap_duration) AS mean_lap
FROM j WHERE rn = 1 GROUP BY session_key, driver_number, stint_number
"""

PIT_STOP_SUMMARY_SQL = """
SELECT session_key, driver_number, count(*) AS n_visits, count(pit_duration) AS n_timed,
       sum(pit_duration) AS total_pit_time, min(pit_duration) AS shortest_pit_time,
       timezone('UTC', min(date)) AS first_visit
FROM pit GROUP BY session_key, driver_number
"""

COMPOUND_CODES_SQL = """
SELECT DISTINCT session_key, driver_number, stint_number, compound,
       CAST(CASE compound WHEN 'SOFT' THEN 1 WHEN 'MEDIUM' THEN 2 WHEN 'HARD' THEN 3
            WHEN 'INTERMEDIATE' THEN 4 WHEN 'WET' THEN 5 WHEN 'TEST_UNKNOWN' THEN 6
            WHEN 'UNKNOWN' THEN 7 ELSE -1 END AS INTEGER) AS compound_code
FROM stints
"""

BEST_LAP_BY_CIRCUIT_YEAR_SQL = """
SELECT s.circuit_key, s.year, l.driver_number, min(l.lap_duration) AS best_lap,
       count(DISTINCT CAST(l.session_key AS VARCHAR) || '|' || CAST(l.lap_number AS VARCHAR))
         AS n_timed_laps
FROM laps l JOIN sessions s ON s.session_key = l.session_key
WHERE l.lap_duration IS NOT NULL
GROUP BY s.circuit_key, s.year, l.driver_number
"""

TIME_CHUNKS_SQL = """
WITH r AS (
  SELECT session_key, try_cast(trim(date_start) AS TIMESTAMPTZ) AS s,
         try_cast(trim(date_end) AS TIMESTAMPTZ) AS e
  FROM sessions WHERE session_name = 'Race'),
k AS (
  SELECT session_key, s,
         unnest(range(0, CAST(floor((epoch_us(e) - epoch_us(s)) / 600e6) AS BIGINT) + 1))
           AS chunk_index
  FROM r WHERE s IS NOT NULL AND e IS NOT NULL AND s <= e),
d AS (SELECT DISTINCT session_key, driver_number FROM drivers)
SELECT k.session_key, d.driver_number, CAST(k.chunk_index AS INTEGER) AS chunk_index,
       timezone('UTC', k.s + to_minutes(CAST(10 * k.chunk_index AS BIGINT))) AS chunk_start,
       timezone('UTC', k.s + to_minutes(CAST(10 * (k.chunk_index + 1) AS BIGINT))) AS chunk_end
FROM k JOIN d ON d.session_key = k.session_key
"""

PENDING_RACE_DRIVERS_SQL = """
SELECT s.meeting_key, d.session_key, d.driver_number
FROM (SELECT DISTINCT session_key, driver_number FROM drivers) d
JOIN sessions s ON s.session_key = d.session_key AND s.session_name = 'Race'
WHERE NOT EXISTS (SELECT 1 FROM car_data c
                  WHERE c.session_key = d.session_key AND c.driver_number = d.driver_number)
"""


TYRE_INDEX_SQL = f"""
WITH {TRAINING_SET_CTE}
SELECT current_tire, count(*) AS n_rows,
       CAST(row_number() OVER (ORDER BY count(*) DESC, current_tire) - 1 AS INTEGER) AS tyre_index
FROM training GROUP BY current_tire
"""

TYRE_ONE_HOT_SQL = f"""
WITH {TRAINING_SET_CTE},
lv AS (
  SELECT current_tire,
         CAST(row_number() OVER (ORDER BY count(*) DESC, current_tire) - 1 AS INTEGER) AS tyre_index,
         count(*) OVER () AS L
  FROM training GROUP BY current_tire)
SELECT t.session_key, t.driver_number, t.lap_number, t.current_tire, lv.tyre_index,
       list_transform(range(0, lv.L - 1),
                      lambda i: CASE WHEN i = lv.tyre_index THEN 1.0 ELSE 0.0 END)::DOUBLE[]
         AS tyre_vector
FROM training t JOIN lv ON lv.current_tire = t.current_tire
"""
