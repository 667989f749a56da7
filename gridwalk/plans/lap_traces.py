"""What the samples taken along a lap show: missing stretches, circuit outlines, time won and lost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from gridwalk.functions.times import parse_instant
from gridwalk.operators.laps import K, LAP_KEY, LAP_SPANS_CTE, lap_intervals
from gridwalk.operators.telemetry import BIN, sample_columns, samples_in_intervals

# A lap is complete if its samples leave no stretch of this length open.
LONGEST_WAIT = 5_000_000
SPAN = [*LAP_KEY, "date_start", "next_date_start", "duration"]


def _slot(moment: str, width: int) -> Column:
    """Where the moment's slot of ``width`` microseconds begins. Moments of one slot lie
    closer together than that, so its first and last are enough to find longer gaps."""
    return F.col(moment) - F.pmod(moment, F.lit(width))


def telemetry_gaps(sessions: DataFrame, drivers: DataFrame, car_data: DataFrame, least_seconds: float = 60.0) -> DataFrame:
    """The stretches of each race, at least ``least_seconds`` (above 0) long, without a sample
    of an entered driver. The race's start and end count as samples, so a driver without
    any gets the whole race. Races without readable times, or that end before they start,
    have no rows.

    Samples are thinned to two per driver and slot before they are shuffled.
    """
    width = round(least_seconds * 1_000_000)
    races = (sessions.where(F.col("session_name") == "Race")
             .select("meeting_key", "session_key", F.unix_micros(parse_instant("date_start")).alias("start"),
                     F.unix_micros(parse_instant("date_end")).alias("end")).where("start <= end"))
    entered = races.join(drivers.select(*K).dropDuplicates(), "session_key")
    samples = (car_data.select(*K, F.unix_micros("date").alias("at")).join(entered, K).where("at BETWEEN start AND end"))
    bounds = entered.withColumn("at", F.explode(F.array("start", "end")))
    key = ["meeting_key", *K]
    seen = (samples.select(*key, "at").unionByName(bounds.select(*key, "at"))
            .groupBy(*key, _slot("at", width).alias("slot")).agg(F.min("at").alias("first"), F.max("at").alias("last")))
    before = F.lag("last").over(Window.partitionBy(*key).orderBy("slot"))
    return (seen.withColumn("before", before).where(F.col("first") - F.col("before") >= width)
            .select(*key, F.timestamp_micros("before").alias("gap_start"), F.timestamp_micros("first").alias("gap_end"),
                    ((F.col("first") - F.col("before")) / 1_000_000).alias("seconds")))


def _timed_spans(laps: DataFrame) -> DataFrame:
    duration = F.round(F.col("lap_duration") * 1_000_000).cast("long")
    return lap_intervals(laps).withColumn("duration", duration).where("duration IS NOT NULL").select(*SPAN)


def _along(spans: DataFrame, samples: DataFrame, *columns: str) -> DataFrame:
    """Each distinct sample in its lap, ``at`` microseconds after the start and before the end."""
    placed = samples_in_intervals(sample_columns(samples, *columns), spans).dropDuplicates([*K, BIN, "date"])
    return placed.withColumn("at", F.unix_micros("date") - F.unix_micros("date_start")).where("at < duration")


def complete_laps(placed: DataFrame, *figures: Column) -> DataFrame:
    """The laps whose samples leave no long stretch open, with ``figures`` over their samples' slots."""
    slots = placed.groupBy(*SPAN, _slot("at", LONGEST_WAIT).alias("slot")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), *figures)
    before = F.lag("last", 1, 0).over(Window.partitionBy(*SPAN).orderBy("slot"))
    names = slots.columns[len(SPAN) + 3:]
    return (slots.withColumn("wait", F.col("first") - before)
            .groupBy(*SPAN).agg(F.max("wait").alias("wait"), F.max("last").alias("last"), *(F.max(c).alias(c) for c in names))
            .where((F.col("wait") < LONGEST_WAIT) & (F.col("duration") - F.col("last") < LONGEST_WAIT)).drop("wait", "last"))


def circuit_points(laps: DataFrame, locations: DataFrame, sessions: DataFrame) -> DataFrame:
    """The outline of each circuit: the car ``locations`` (x, y, z) of its fastest complete lap.

    Locations are read a second time for these few laps instead of being brought
    together by circuit.
    """
    spans = _timed_spans(laps)
    order = ["duration", *LAP_KEY, "date_start", "next_date_start"]
    drawn = (complete_laps(_along(spans, locations))
             .join(sessions.select("session_key", "circuit_key"), "session_key")
             .groupBy("circuit_key").agg(F.min(F.struct(*order)).alias("lap")).select("circuit_key", "lap.*"))
    points = _along(drawn, locations, "x", "y", "z")
    by_time = Window.partitionBy("circuit_key").orderBy("at")
    return points.select(
        "circuit_key", F.row_number().over(by_time).alias("point_order"), *(F.col(c).cast("double").alias(c) for c in "xyz"),
        F.format_string("session %d, car %d, lap %d", *LAP_KEY).alias("description"))


def best_lap_delta(laps: DataFrame, car_data: DataFrame) -> DataFrame:
    """Each driver's fastest complete lap against the session's fastest, at every percent of
    the distance: ``time_s`` is the latest moment at which the car has covered no more.

    Distances are whole numbers (speed times microseconds), so percents fall exactly.
    """
    driven = complete_laps(_along(_timed_spans(laps), car_data, "speed"), F.max("speed").alias("top")).where("top > 0")
    order = ["duration", "lap_number", "date_start", "next_date_start"]
    fastest = F.min(F.struct("duration", "driver_number")).over(Window.partitionBy("session_key"))["driver_number"]
    chosen = (driven.groupBy(*K).agg(F.min(F.struct(*order)).alias("lap")).select(*K, "lap.*")
              .withColumn("reference_driver", fastest))
    lap = Window.partitionBy(*K)
    ordered = lap.orderBy("at")
    steps = (_along(chosen, car_data, "speed")
             .withColumns({"from": F.when(F.row_number().over(ordered) == 1, 0).otherwise(F.col("at")),
                           "next": F.lead("at").over(ordered)})
             .withColumn("to", F.coalesce("next", "duration"))
             .withColumn("step", F.col("speed") * (F.col("to") - F.col("from")))
             .withColumn("after", F.sum("step").over(ordered))
             .withColumns({"before": F.col("after") - F.col("step"), "whole": F.sum("step").over(lap)}))
    # The percents reached in a step; the last step has all that are left.
    least = F.expr("greatest(1, (100 * before + whole - 1) div whole)")
    most = F.expr("if(next IS NULL, 100, (100 * after + whole - 1) div whole - 1)")
    reached = (steps.withColumns({"least": least, "most": most}).where("least <= most")
               .withColumn("percent", F.explode(F.sequence(F.col("least").cast("int"), F.col("most").cast("int")))))
    moved = (F.col("percent") * F.col("whole") - 100 * F.col("before")) / (100.0 * F.col("speed"))
    time = F.when((F.col("percent") == 100) | (F.col("speed") == 0), F.col("to")).otherwise(F.col("from") + moved) / 1_000_000
    reference = F.max(F.when(F.col("driver_number") == F.col("reference_driver"), F.col("time_s"))).over(
        Window.partitionBy("session_key", "percent"))
    return (reached.withColumn("time_s", time)
            .select(*LAP_KEY, "reference_driver", "percent", "time_s", (F.col("time_s") - reference).alias("delta_s")))


# --- the same results stated in SQL (DuckDB, stored tables as views) ----------
TELEMETRY_GAPS_SQL = """
WITH race AS (
  SELECT meeting_key, session_key, try_cast(trim(date_start) AS TIMESTAMPTZ) AS s, try_cast(trim(date_end) AS TIMESTAMPTZ) AS e
  FROM sessions WHERE session_name = 'Race'),
entered AS (
  SELECT race.*, driver_number FROM race JOIN (SELECT DISTINCT session_key, driver_number FROM drivers) USING (session_key)
  WHERE s <= e),
moments AS (
  SELECT meeting_key, session_key, driver_number, s AS t FROM entered
  UNION ALL SELECT meeting_key, session_key, driver_number, e FROM entered
  UNION ALL SELECT r.meeting_key, session_key, driver_number, c.date FROM entered r JOIN car_data c USING (session_key, driver_number)
  WHERE c.date BETWEEN s AND e),
pairs AS (SELECT *, lag(t) OVER (PARTITION BY session_key, driver_number ORDER BY t) AS before FROM moments)
SELECT meeting_key, session_key, driver_number, timezone('UTC', before) AS gap_start, timezone('UTC', t) AS gap_end,
       (epoch_us(t) - epoch_us(before)) / 1e6 AS seconds
FROM pairs WHERE epoch_us(t) - epoch_us(before) >= 60000000
"""

COMPLETE_LAPS_CTE = LAP_SPANS_CTE + """,
c AS (SELECT DISTINCT session_key, driver_number, timezone('UTC', date) AS date, rpm, speed, n_gear FROM car_data),
placed AS (
  SELECT session_key, driver_number, lap_number, CAST(round(lap_duration * 1000000) AS BIGINT) AS duration,
         epoch_us(c.date) - epoch_us(date_start) AS since_start, rpm, speed, n_gear
  FROM spans JOIN c USING (session_key, driver_number) WHERE c.date >= date_start AND c.date < next_date_start),
held AS (
  SELECT *, lag(since_start, 1, 0) OVER lap AS previous, lead(since_start, 1, duration) OVER lap AS following
  FROM placed WHERE since_start < duration
  WINDOW lap AS (PARTITION BY session_key, driver_number, lap_number ORDER BY since_start)),
complete AS (
  SELECT session_key, driver_number, lap_number, duration, max(speed) AS top FROM held GROUP BY ALL
  HAVING max(since_start - previous) < 5000000 AND max(following - since_start) < 5000000)"""

CIRCUIT_POINTS_SQL = f"""
WITH {COMPLETE_LAPS_CTE},
ranked AS (
  SELECT circuit_key, session_key, driver_number, lap_number,
         row_number() OVER (PARTITION BY circuit_key ORDER BY duration, session_key, driver_number, lap_number) AS rank
  FROM complete JOIN sessions USING (session_key))
SELECT circuit_key, CAST(row_number() OVER (PARTITION BY circuit_key ORDER BY since_start) AS INTEGER) AS point_order,
       CAST(rpm AS DOUBLE) AS x, CAST(speed AS DOUBLE) AS y, CAST(n_gear AS DOUBLE) AS z,
       'session ' || session_key || ', car ' || driver_number || ', lap ' || lap_number AS description
FROM ranked JOIN held USING (session_key, driver_number, lap_number) WHERE rank = 1
"""

BEST_LAP_DELTA_SQL = f"""
WITH {COMPLETE_LAPS_CTE},
own AS (
  SELECT * FROM complete WHERE top > 0
  QUALIFY row_number() OVER (PARTITION BY session_key, driver_number ORDER BY duration, lap_number) = 1),
compared AS (SELECT *, first(driver_number) OVER (PARTITION BY session_key ORDER BY duration, driver_number) AS reference_driver FROM own),
steps AS (
  SELECT session_key, driver_number, lap_number, reference_driver, speed, following AS til,
         CASE WHEN previous = 0 AND since_start = min(since_start) OVER lap THEN 0 ELSE since_start END AS start
  FROM compared JOIN held USING (session_key, driver_number, lap_number)
  WINDOW lap AS (PARTITION BY session_key, driver_number)),
sums AS (
  SELECT *, sum(speed * (til - start)) OVER (PARTITION BY session_key, driver_number ORDER BY start) - speed * (til - start) AS done,
         sum(speed * (til - start)) OVER (PARTITION BY session_key, driver_number) AS whole
  FROM steps),
curve AS (
  SELECT session_key, driver_number, lap_number, reference_driver, CAST(p AS INTEGER) AS percent,
         max(CASE WHEN speed = 0 THEN til ELSE least(til, start + (p * whole / 100.0 - done) / speed) END) / 1e6 AS time_s
  FROM sums, range(1, 101) AS r(p) WHERE 100 * done <= p * whole GROUP BY ALL)
SELECT a.*, a.time_s - b.time_s AS delta_s
FROM curve a JOIN curve b ON b.session_key = a.session_key AND b.driver_number = a.reference_driver AND b.percent = a.percent
"""
