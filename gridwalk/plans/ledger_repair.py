"""Load-ledger entries whose rows never reached their table.

A load that fails while inserting may already stand in the ledger, and is then never
tried again. Comparing the landed responses with the stored keys finds such entries.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from gridwalk.plans.loading import ENDPOINT_KEYS, ENDPOINT_TABLE, latest_endpoint_records
from gridwalk.sources.landed import INSTANT_COLUMNS, RESPONSES_CTE, typed_fields_sql

CHECKED = ("drivers", "laps", "pit", "stints", "position")
LEDGER_KEY = ["table_name", "meeting_key", "session_key"]
_DRIVER = ["session_key", "driver_number"]


def _known_keys(records: DataFrame, keys: list[str]) -> DataFrame:
    return records.dropna(subset=keys)


def unloaded_entries(ledger: DataFrame, api: DataFrame, stored: dict[str, DataFrame]) -> DataFrame:
    """The entries of ``ledger`` to load again, with the reason and both counts of keys.

    An entry is reopened if its table holds nothing of the session, or lacks keys that the
    latest landed responses have. Records without a whole key, and those of drivers that
    are neither stored nor landed, could not be loaded and don't count. Keys are counted
    by session before they meet the ledger.
    """
    entered = (stored["drivers"].select(*_DRIVER)
               .unionByName(_known_keys(latest_endpoint_records(api, "drivers"), _DRIVER).select(*_DRIVER)).dropDuplicates())

    def check(endpoint: str) -> DataFrame:
        keys, table = ENDPOINT_KEYS[endpoint], stored[ENDPOINT_TABLE[endpoint]]
        held = table.select(*keys).dropDuplicates()
        landed = (_known_keys(latest_endpoint_records(api, endpoint), keys).select("meeting_key", *keys).dropDuplicates()
                  .join(entered, _DRIVER, "left_semi").join(held, keys, "left_anti"))
        missing = landed.groupBy("meeting_key", "session_key").agg(F.count(F.lit(1)).alias("missing_keys"))
        return (ledger.where(F.col("table_name") == endpoint).select(*LEDGER_KEY)
                .join(held.groupBy("session_key").agg(F.count(F.lit(1)).alias("stored_keys")), "session_key", "left")
                .join(missing, ["meeting_key", "session_key"], "left")
                .select(*LEDGER_KEY, *(F.coalesce(c, F.lit(0)).alias(c) for c in ("stored_keys", "missing_keys"))))

    entries = reduce(DataFrame.unionByName, map(check, CHECKED))
    return entries.where("stored_keys = 0 OR missing_keys > 0").select(
        *LEDGER_KEY, F.when(F.col("stored_keys") == 0, "nothing_stored").otherwise("incomplete").alias("reason"),
        "stored_keys", "missing_keys")


def without_entries(ledger: DataFrame, reopened: DataFrame) -> DataFrame:
    """The ledger less the reopened entries. Entries with a NULL in their key stay."""
    return ledger.join(reopened.select(*LEDGER_KEY), LEDGER_KEY, "left_anti").select(*ledger.columns)


# --- the same result stated in SQL (DuckDB, stored tables as views) ------------
def _landed_sql(endpoint: str) -> str:
    return f"(SELECT {typed_fields_sql(endpoint)} FROM latest_recs WHERE endpoint = '{endpoint}')"


def _check_sql(endpoint: str) -> str:
    table, keys = ENDPOINT_TABLE[endpoint], ENDPOINT_KEYS[endpoint]
    held = ", ".join(f"timezone('UTC', {k}) AS {k}" if k in INSTANT_COLUMNS.get(endpoint, []) else k for k in keys)
    whole = " AND ".join(f"r.{k} IS NOT NULL" for k in keys)
    same = " AND ".join(f"h.{k} = r.{k}" for k in keys)
    return f"""
SELECT table_name, meeting_key, session_key,
       (SELECT count(*) FROM (SELECT DISTINCT {held} FROM {table}) h WHERE h.session_key = l.session_key) AS stored_keys,
       (SELECT count(*) FROM (
          SELECT DISTINCT r.meeting_key, {", ".join(f"r.{k}" for k in keys)} FROM {_landed_sql(endpoint)} r
          WHERE {whole} AND (r.session_key, r.driver_number) IN (FROM entered)
            AND NOT EXISTS (SELECT 1 FROM (SELECT {held} FROM {table}) h WHERE {same})) m
        WHERE m.meeting_key = l.meeting_key AND m.session_key = l.session_key) AS missing_keys
FROM ingestion_logs l WHERE table_name = '{endpoint}'"""


UNLOADED_ENTRIES_SQL = f"""
WITH {RESPONSES_CTE},
entered AS (
  SELECT session_key, driver_number FROM drivers
  UNION SELECT session_key, driver_number FROM {_landed_sql("drivers")} WHERE session_key IS NOT NULL AND driver_number IS NOT NULL),
checked AS ({" UNION ALL ".join(map(_check_sql, CHECKED))})
SELECT table_name, meeting_key, session_key, CASE WHEN stored_keys = 0 THEN 'nothing_stored' ELSE 'incomplete' END AS reason,
       stored_keys, missing_keys
FROM checked WHERE stored_keys = 0 OR missing_keys > 0
"""
