"""Tyre stints: inclusive lap ranges per driver and session."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from gridwalk.operators.rows import first_by_order

K = ["session_key", "driver_number"]
STINT_KEY = K + ["stint_number"]


def distinct_stints(stints: DataFrame) -> DataFrame:
    """One row per stint key (repeated rows of a key are copies).

    Stints are hash-partitioned by (session, driver) first, the key every
    consumer joins on, so the dedup and the following join share one
    shuffle."""
    rest = [c for c in stints.columns if c not in STINT_KEY]
    return first_by_order(stints.repartition(*K), STINT_KEY, [F.col(c) for c in rest],
                          columns=rest)


def stint_candidates(laps: DataFrame, stints: DataFrame, stint_columns: list[str] | None = None,
                     distinct: bool = True) -> DataFrame:
    """Every (lap, stint) pair of the same session and driver whose inclusive
    range holds the lap; a NULL ``lap_end`` matches nothing.

    Equi-join on (session, driver) with a range condition: each lap meets only
    the stints of its own driver and session, a small, physically bounded set
    (tyre sets per car and session), so no binning is needed."""
    stint_columns = stint_columns or ["lap_start", "lap_end", "compound", "tyre_age_at_start"]
    bounds = [c for c in ("lap_start", "lap_end") if c not in stint_columns]
    s = (distinct_stints(stints) if distinct else stints).select(
        *[F.col(c).alias(f"_s_{c}") for c in K], "stint_number", *stint_columns, *bounds)
    cond = ((F.col("session_key") == F.col("_s_session_key"))
            & (F.col("driver_number") == F.col("_s_driver_number"))
            & (F.col("lap_number") >= F.col("lap_start"))
            & (F.col("lap_number") <= F.col("lap_end")))
    return laps.join(s, cond, "inner").drop("_s_session_key", "_s_driver_number", *bounds)


def resolve_overlaps(candidates: DataFrame) -> DataFrame:
    """One stint per lap: where stints overlap, the highest stint number."""
    lap_key = K + ["lap_number"]
    rest = [c for c in candidates.columns if c not in lap_key and c != "stint_number"]
    return first_by_order(candidates, lap_key, [-F.col("stint_number")],
                          columns=["stint_number"] + rest)


def assign_stints(laps: DataFrame, stints: DataFrame,
                  stint_columns: list[str] | None = None, distinct: bool = True) -> DataFrame:
    """Attach to each lap the stint whose inclusive range holds it; laps in no
    stint drop, and where stints overlap the highest stint number wins."""
    return resolve_overlaps(stint_candidates(laps, stints, stint_columns, distinct))


def lap_stint_assignment(laps: DataFrame, stints: DataFrame) -> DataFrame:
    """Every lap key inside a stint, with its stint, compound as stored, laps
    on the current tyre set and the tyre age."""
    keys = laps.select(*K, "lap_number").repartition(*K).dropDuplicates()
    assigned = assign_stints(keys, stints)
    on_tyre = F.col("lap_number") - F.col("lap_start") + 1
    return assigned.select(
        "session_key", "driver_number", "lap_number", "stint_number", "compound",
        on_tyre.cast("int").alias("laps_on_current_tire"),
        (F.col("tyre_age_at_start") + on_tyre - 1).cast("int").alias("tyre_age"),
    )


# --- the same results stated in SQL (DuckDB, stored tables as views) ----------
LAP_STINT_ASSIGNMENT_SQL = """
WITH st AS (SELECT DISTINCT * FROM stints),
lk AS (SELECT DISTINCT session_key, driver_number, lap_number FROM laps),
j AS (
  SELECT lk.*, st.stint_number, st.compound, st.lap_start, st.tyre_age_at_start,
         row_number() OVER (PARTITION BY lk.session_key, lk.driver_number, lk.lap_number
                            ORDER BY st.stint_number DESC) AS rn
  FROM lk JOIN st ON st.session_key = lk.session_key AND st.driver_number = lk.driver_number
                 AND lk.lap_number >= st.lap_start AND lk.lap_number <= st.lap_end)
SELECT session_key, driver_number, lap_number, stint_number, compound,
       CAST(lap_number - lap_start + 1 AS INTEGER) AS laps_on_current_tire,
       CAST(tyre_age_at_start + lap_number - lap_start AS INTEGER) AS tyre_age
FROM j WHERE rn = 1
"""
