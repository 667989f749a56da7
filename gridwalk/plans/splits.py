"""Reproducible train/test splits of lap feature rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from gridwalk.functions.keys import unit_hash
from gridwalk.plans.features import LAP_FEATURES_CTE, TRAINING_SET_CTE, complete_rows

DEFAULT_SEED = 99


def row_split(features: DataFrame, seed: int = DEFAULT_SEED,
              train_fraction: float = 0.8) -> DataFrame:
    """80/20 split of complete feature rows by a hash of the lap key.

    ``u`` depends only on the seed and the key, so the split is the same on any
    cluster, partitioning or rerun, and a SQL engine reproduces it exactly.
    """
    rows = complete_rows(features)
    u = unit_hash(seed, "session_key", "driver_number", "lap_number")
    return (rows.withColumn("u", u)
            .withColumn("split", F.when(F.col("u") < train_fraction, "train").otherwise("test")))


def group_u(seed: int = DEFAULT_SEED):
    return unit_hash(seed, "circuit_key", "session_key")


def with_group_split(training: DataFrame, seed: int = DEFAULT_SEED,
                     train_fraction: float = 0.8) -> DataFrame:
    """Mark each row with its (circuit, session) group's split. The split is a
    pure function of the group key, so no group can land on both sides and no
    shuffle is needed to decide it."""
    return (training.withColumn("u", group_u(seed))
            .withColumn("split", F.when(F.col("u") <= train_fraction, "train").otherwise("test")))


def select_groups(df: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``df`` whose group key occurs in ``groups`` (a semi join: rows
    are never repeated, whatever ``groups`` holds)."""
    return df.join(groups.select(*keys).dropDuplicates(), keys, "left_semi")


def group_split(training: DataFrame, seed: int = DEFAULT_SEED,
                train_fraction: float = 0.8) -> DataFrame:
    """One row per (circuit, session) group with its split and row count."""
    marked = with_group_split(training, seed, train_fraction)
    return (marked.groupBy("circuit_key", "session_key", "u", "split")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select("circuit_key", "session_key", "u", "split", "n_rows"))


def default_holdout_session(training: DataFrame) -> str | None:
    """The race session with the most training rows (ties: smallest key).

    Computed by a distributed count per session; only the chosen key (one
    scalar) reaches the driver."""
    counts = (training.where(F.col("session_type") == "Race")
              .groupBy("session_key").agg(F.count(F.lit(1)).alias("n")))
    best = counts.agg(F.min(F.struct((-F.col("n")).alias("neg_n"),
                                     F.col("session_key").cast("long").alias("sk"))).alias("b"))
    row = best.select(F.col("b.sk")).first()
    return None if row is None or row[0] is None else str(row[0])


def with_holdout_split(training: DataFrame, session_key=None) -> DataFrame:
    """Mark rows of one session as test, all others as train (default session:
    :func:`default_holdout_session`)."""
    if session_key is None:
        session_key = default_holdout_session(training)
    test = F.col("session_key") == F.lit(None if session_key is None else str(session_key))
    return training.withColumn("split", F.when(test, "test").otherwise("train"))


def split_counts(training: DataFrame, seed: int = DEFAULT_SEED, holdout_session=None) -> DataFrame:
    """Train and test row counts under the row, group and held-out-session
    splits, both splits always present (possibly 0)."""
    by_row = (training.withColumn("u", unit_hash(seed, "session_key", "driver_number", "lap_number"))
              .withColumn("split", F.when(F.col("u") < 0.8, "train").otherwise("test"))
              .select(F.lit("row").alias("method"), "split"))
    by_group = with_group_split(training, seed).select(F.lit("group").alias("method"), "split")
    by_holdout = with_holdout_split(training, holdout_session).select(
        F.lit("holdout").alias("method"), "split")
    counted = (by_row.unionByName(by_group).unionByName(by_holdout)
               .groupBy("method", "split").agg(F.count(F.lit(1)).alias("n_rows")))
    spark = training.sparkSession
    frame = spark.createDataFrame(
        [(m, s) for m in ("row", "group", "holdout") for s in ("train", "test")],
        "method string, split string")
    return (frame.join(counted, ["method", "split"], "left")
            .select("method", "split", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")))


# --- the same results stated in SQL (DuckDB, stored tables as views) ----------

def unit_hash_sql(*parts: str, seed: int = DEFAULT_SEED) -> str:
    """DuckDB text of :func:`unit_hash` over the given column expressions."""
    joined = " || '|' || ".join(f"CAST({p} AS VARCHAR)" for p in parts)
    return (f"CAST(('0x' || substr(md5('{seed}|' || {joined}), 1, 8)) AS BIGINT) "
            f"/ 4294967296.0")


ROW_SPLIT_SQL = f"""
WITH {LAP_FEATURES_CTE},
u AS (
  SELECT session_key, driver_number, lap_number,
         {unit_hash_sql('session_key', 'driver_number', 'lap_number')} AS u
  FROM features
  WHERE current_lap_time IS NOT NULL AND previous_lap_time IS NOT NULL
    AND lap_time_delta IS NOT NULL AND accumulated_time IS NOT NULL
    AND current_tire IS NOT NULL AND current_tire <> 'TEST_UNKNOWN')
SELECT session_key, driver_number, lap_number, u,
       CASE WHEN u < 0.8 THEN 'train' ELSE 'test' END AS split
FROM u
"""

GROUP_SPLIT_SQL = f"""
WITH {TRAINING_SET_CTE},
g AS (SELECT circuit_key, session_key, count(*) AS n_rows FROM training
      GROUP BY circuit_key, session_key),
u AS (SELECT *, {unit_hash_sql('circuit_key', 'session_key')} AS u FROM g)
SELECT circuit_key, session_key, u, CASE WHEN u <= 0.8 THEN 'train' ELSE 'test' END AS split,
       n_rows
FROM u
"""

SPLIT_COUNTS_SQL = f"""
WITH {TRAINING_SET_CTE},
hold AS (
  SELECT session_key FROM training WHERE session_type = 'Race'
  GROUP BY session_key ORDER BY count(*) DESC, CAST(session_key AS BIGINT) LIMIT 1),
marked AS (
  SELECT 'row' AS method,
         CASE WHEN {unit_hash_sql('session_key', 'driver_number', 'lap_number')} < 0.8
              THEN 'train' ELSE 'test' END AS split FROM training
  UNION ALL
  SELECT 'group', CASE WHEN {unit_hash_sql('circuit_key', 'session_key')} <= 0.8
                       THEN 'train' ELSE 'test' END FROM training
  UNION ALL
  SELECT 'holdout', CASE WHEN session_key IN (SELECT session_key FROM hold)
                         THEN 'test' ELSE 'train' END FROM training),
frame AS (SELECT * FROM (VALUES ('row'), ('group'), ('holdout')) m(method),
                        (VALUES ('train'), ('test')) s(split))
SELECT f.method, f.split, count(m.method) AS n_rows
FROM frame f LEFT JOIN marked m ON m.method = f.method AND m.split = f.split
GROUP BY f.method, f.split
"""
