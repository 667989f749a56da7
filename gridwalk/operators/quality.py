"""Primary-key and foreign-key checks over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from gridwalk.functions.keys import key_text

# Primary key of each stored table, in the order used for key text.
PRIMARY_KEYS = {
    "meetings": ["meeting_key"],
    "sessions": ["session_key"],
    "drivers": ["session_key", "driver_number"],
    "laps": ["session_key", "driver_number", "lap_number"],
    "stints": ["session_key", "driver_number", "stint_number"],
    "pit": ["session_key", "driver_number", "date"],
    "positions": ["session_key", "driver_number", "date"],
    "car_data": ["session_key", "driver_number", "date"],
    "ingestion_logs": ["meeting_key", "session_key", "table_name"],
}
# Foreign keys: (child table, parent table, child columns, parent columns).
FOREIGN_KEYS = [
    ("sessions", "meetings", ["meeting_key"], ["meeting_key"]),
    ("drivers", "sessions", ["session_key"], ["session_key"]),
    *[(child, "drivers", ["session_key", "driver_number"], ["session_key", "driver_number"])
      for child in ["laps", "stints", "pit", "positions", "car_data"]],
    *[(child, "meetings", ["meeting_key"], ["meeting_key"])
      for child in ["drivers", "laps", "stints", "pit", "positions", "car_data"]],
]


def key_violations_of(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """NULL key columns and keys held by more than one row in one table.

    Rows are counted per raw key (grouping treats NULLs as equal, like the
    key text does) with a hash aggregate combined map-side; the key text is
    built only for the few offending keys, not for every row."""
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    counted = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
               .withColumn("_null", null_key))
    offending = counted.where(F.col("_null") | (F.col("n_rows") > 1))
    reason = F.when(F.col("_null"), "null_key").otherwise("duplicate_key")
    return offending.select(F.lit(table).alias("table_name"), reason.alias("reason"),
                            key_text(offending, keys).alias("key_text"), "n_rows")


def key_violations(tables) -> DataFrame:
    out = None
    for table, keys in PRIMARY_KEYS.items():
        part = key_violations_of(getattr(tables, table), table, keys)
        out = part if out is None else out.unionByName(part)
    return out


def orphans_of(child: DataFrame, parent: DataFrame, child_table: str, parent_table: str,
               child_cols: list[str], parent_cols: list[str]) -> DataFrame:
    """Child rows whose non-NULL foreign key has no parent row, counted per
    key. Child rows are first counted per foreign key (combined map-side), so
    the anti join sees one row per distinct key rather than every child row;
    the parent side is reduced to its distinct keys."""
    present = F.lit(True)
    for c in child_cols:
        present = present & F.col(c).isNotNull()
    refs = (child.where(present).groupBy(*child_cols).agg(F.count(F.lit(1)).alias("n_rows")))
    parents = parent.select(*[F.col(p).alias(c) for p, c in zip(parent_cols, child_cols)]).dropDuplicates()
    missing = refs.join(parents, child_cols, "left_anti")
    return missing.select(F.lit(child_table).alias("child_table"),
                          F.lit(parent_table).alias("parent_table"),
                          key_text(missing, child_cols).alias("key_text"), "n_rows")


def orphan_rows(tables) -> DataFrame:
    out = None
    for child, parent, ccols, pcols in FOREIGN_KEYS:
        part = orphans_of(getattr(tables, child), getattr(tables, parent), child, parent, ccols, pcols)
        out = part if out is None else out.unionByName(part)
    return out


# --- the same results stated in SQL (DuckDB, stored tables as views) ----------
TIMESTAMP_KEY_COLUMNS = {"date"}


def key_text_sql(columns: list[str]) -> str:
    parts = []
    for c in columns:
        text = (f"strftime(timezone('UTC', {c}), '%Y-%m-%d %H:%M:%S.%f')"
                if c in TIMESTAMP_KEY_COLUMNS else f"CAST({c} AS VARCHAR)")
        parts.append(f"coalesce({text}, 'NULL')")
    return "concat_ws('|', " + ", ".join(parts) + ")"


def _key_violation_sql(table: str, keys: list[str]) -> str:
    any_null = " OR ".join(f"{k} IS NULL" for k in keys)
    return f"""
SELECT '{table}' AS table_name,
       CASE WHEN bool_or({any_null}) THEN 'null_key' ELSE 'duplicate_key' END AS reason,
       {key_text_sql(keys)} AS key_text, count(*) AS n_rows
FROM {table} GROUP BY {key_text_sql(keys)}
HAVING bool_or({any_null}) OR count(*) > 1"""


def _orphan_sql(child: str, parent: str, ccols: list[str], pcols: list[str]) -> str:
    present = " AND ".join(f"c.{c} IS NOT NULL" for c in ccols)
    match = " AND ".join(f"p.{p} = c.{c}" for p, c in zip(pcols, ccols))
    key = key_text_sql([f"c.{c}" for c in ccols])
    return f"""
SELECT '{child}' AS child_table, '{parent}' AS parent_table, {key} AS key_text, count(*) AS n_rows
FROM {child} c
WHERE {present} AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE {match})
GROUP BY {key}"""


KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    _key_violation_sql(t, k) for t, k in PRIMARY_KEYS.items()) + "\n"
ORPHAN_ROWS_SQL = "\nUNION ALL\n".join(_orphan_sql(*fk) for fk in FOREIGN_KEYS) + "\n"
