"""Loads of landed weather and per-driver records, and a comparison of laps fetched again."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from gridwalk.functions.times import parse_instant
from gridwalk.operators.rows import first_by_order
from gridwalk.plans.loading import ENDPOINT_KEYS, body_order, landed_laps
from gridwalk.sources.landed import RECORD_SCHEMAS, latest_records, typed_records

DRIVER = ["session_key", "driver_number"]


def weather_load(api: DataFrame, ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Weather readings to store, one per session and instant, and the records rejected because
    one of the two is missing (response_id, ordinal, reason).

    Sessions whose weather the ledger lists are skipped. Rainfall is a whole number; any other
    value gives NULL.
    """
    columns = [c for c in RECORD_SCHEMAS["weather"].fieldNames() if c != "rainfall"]
    recs = (latest_records(api, "weather", typed=False)
            .withColumn("_rainfall", F.from_json("record", "rainfall int")["rainfall"]))
    recs = typed_records(recs, "weather").drop("rainfall").withColumnRenamed("_rainfall", "rainfall")
    done = ledger.where("table_name = 'weather'").select("meeting_key", "session_key")
    recs = recs.join(done, ["meeting_key", "session_key"], "left_anti")
    bad = F.col("session_key").isNull() | F.col("date").isNull()
    key = ["session_key", "date"]
    rows = first_by_order(recs.where(~bad), key, body_order(), columns=[c for c in [*columns, "rainfall"] if c not in key])
    rejects = recs.where(bad).select("response_id", "ordinal", F.lit("null_key").alias("reason"))
    return rows.select("session_key", "meeting_key", "date", "air_temperature", "humidity", "pressure", "rainfall",
                       "track_temperature", "wind_direction", "wind_speed"), rejects


def entered_drivers(drivers: DataFrame, sessions: DataFrame, races_only: bool = True) -> DataFrame:
    """The (session, driver) pairs of the rosters, of races only or of all sessions."""
    entered = drivers.select(*DRIVER).dropDuplicates()
    if races_only:
        entered = entered.join(sessions.where("session_name = 'Race'"), "session_key", "left_semi")
    return entered


def pending_driver_records(responses: DataFrame, endpoint: str, entered: DataFrame,
                           stored: DataFrame | None = None) -> DataFrame:
    """Landed records of entered drivers that have no ``stored`` row yet, one per driver, session
    and instant: the first in load order."""
    if stored is not None:
        entered = entered.join(stored.select(*DRIVER).dropDuplicates(), DRIVER, "left_anti")
    columns = RECORD_SCHEMAS[endpoint].fieldNames()
    recs = latest_records(responses, endpoint).where("date is not null").join(entered, DRIVER, "left_semi")
    key = [*DRIVER, "date"]
    return first_by_order(recs, key, body_order(), columns=[c for c in columns if c not in key]).select(*columns)


def refetched_lap_changes(api: DataFrame, laps: DataFrame) -> DataFrame:
    """Laps that differ between the stored table and the landed responses, over the sessions that
    both have.

    A lap is 'not_stored', 'not_landed' or 'changed'; changed_columns then names the columns whose
    landed value no stored row of the lap has. Start dates compare as instants.
    """
    key = ENDPOINT_KEYS["laps"]
    others = [c for c in laps.columns if c not in key]

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.withColumn("date_start", parse_instant("date_start")).select(
            *key, F.struct(*others).alias(name))

    landed = landed_laps(api)
    stored_side = side(laps.join(landed.select("session_key").distinct(), "session_key", "left_semi"), "stored")
    landed_side = side(landed.join(laps.select("session_key").distinct(), "session_key", "left_semi"), "landed")
    by_lap = stored_side.join(landed_side, key, "full").groupBy(*key).agg(
        F.count("stored").alias("n_stored"), F.count("landed").alias("n_landed"),
        F.min("stored.lap_duration").alias("stored_duration"), F.min("landed.lap_duration").alias("landed_duration"),
        *[F.bool_or(F.col(f"stored.{c}").eqNullSafe(F.col(f"landed.{c}"))).alias(f"_{c}") for c in others])
    changed = F.concat_ws(",", *[F.when(~F.col(f"_{c}"), F.lit(c)) for c in others])
    status = (F.when(F.col("n_stored") == 0, "not_stored").when(F.col("n_landed") == 0, "not_landed")
              .when(changed != "", "changed"))
    return by_lap.withColumn("status", status).where("status is not null").select(
        *key, "status", F.when(F.col("status") == "changed", changed).alias("changed_columns"),
        "stored_duration", "landed_duration")
