"""Loading landed API responses into the stored tables.

All steps are set-based Spark jobs: the existence checks the loader needs
(is this session loaded? is this key stored? does the parent exist?) are anti
and semi joins over whole tables instead of one lookup per record.
"""

from __future__ import annotations

import functools
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from gridwalk.functions.times import parse_instant
from gridwalk.operators.rows import first_by_order
from gridwalk.sources.by_session import is_known
from gridwalk.sources.landed import (RECORD_SCHEMAS, RESPONSES_CTE, field_sql, latest_records,
                                     records, request_param, request_param_sql, segments_text,
                                     successful, typed_fields_sql, typed_records)
from gridwalk.sources.load_store import LoadStore

PER_SESSION_ENDPOINTS = ["drivers", "laps", "pit", "position", "race_control", "stints"]
# Stored table receiving each endpoint's records.
ENDPOINT_TABLE = {"meetings": "meetings", "sessions": "sessions", "drivers": "drivers",
                  "laps": "laps", "pit": "pit", "stints": "stints", "position": "positions",
                  "race_control": "race_control"}
# Tables with many rows for each session.
SESSION_TABLES = ("drivers", "laps", "pit", "stints", "positions", "race_control", "weather", "intervals", "car_data",
                  "location", "team_radio")
# What a load store keeps beside them: the ledger, the ledger of single drivers, and rejected records.
LEDGER, DRIVER_LEDGER, QUARANTINE = "ledger", "driver-ledger", "quarantine"
# Primary key of each endpoint's stored table.
ENDPOINT_KEYS = {
    "meetings": ["meeting_key"],
    "sessions": ["session_key"],
    "drivers": ["session_key", "driver_number"],
    "laps": ["session_key", "driver_number", "lap_number"],
    "stints": ["session_key", "driver_number", "stint_number"],
    "pit": ["session_key", "driver_number", "date"],
    "position": ["session_key", "driver_number", "date"],
    "race_control": ["session_key", "driver_number", "date"],
}
# Parent endpoint and the foreign-key columns pointing to it.
ENDPOINT_PARENT = {
    "sessions": ("meetings", ["meeting_key"]),
    "drivers": ("sessions", ["session_key"]),
    **{ep: ("drivers", ["session_key", "driver_number"])
       for ep in ["laps", "stints", "pit", "position", "race_control"]},
}
LAPS_STORED_COLUMNS = [
    "driver_number", "session_key", "meeting_key", "i1_speed", "i2_speed", "st_speed",
    "date_start", "lap_duration", "is_pit_out_lap", "duration_sector_1", "duration_sector_2",
    "duration_sector_3", "segments_sector_1", "segments_sector_2", "segments_sector_3",
    "lap_number",
]


def stored_keys_for(stored: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """The stored keys that a batch can collide with.

    The stored side is first reduced to the values of the leading key column
    (the session, or the meeting) that occur in the batch, with a semi join
    against the batch's distinct values (broadcast after a size check). An
    incremental batch touches few sessions, so the following anti join sees
    only those sessions' stored keys, not the whole table. Of a table laid out
    by session, only their folders are read."""
    lead = keys[0]
    present = batch.select(lead).where(is_known(F.col(lead))).dropDuplicates()
    return stored.select(*keys).join(present, lead, "left_semi")


def body_order() -> list[Column]:
    """Load order of records: fetched_at, response_id, then position in the body."""
    return [F.unix_micros("fetched_at"), F.col("response_id"), F.col("ordinal")]


def conform(typed: DataFrame, endpoint: str) -> DataFrame:
    """Typed records in the stored layout of their table (laps keep the flag
    and segment lists as stored text)."""
    if endpoint != "laps":
        return typed
    return typed.select(
        *[c for c in typed.columns if c not in LAPS_STORED_COLUMNS],
        *[segments_text(c).alias(c) if c.startswith("segments_sector_")
          else F.lower(F.col(c)).alias(c) if c == "is_pit_out_lap"
          else F.col(c) for c in LAPS_STORED_COLUMNS])


def endpoint_records(responses: DataFrame, endpoint: str, keep: list[str] | tuple = ()) -> DataFrame:
    return conform(typed_records(records(responses, endpoint, keep), endpoint), endpoint)


def latest_endpoint_records(api: DataFrame, endpoint: str) -> DataFrame:
    return conform(latest_records(api, endpoint), endpoint)


# --- reading and conforming -----------------------------------------------------

def read_landed_records(api: DataFrame, endpoint: str = "race_control") -> DataFrame:
    """Every record of every successful response of one endpoint, typed."""
    typed = typed_records(records(successful(api), endpoint), endpoint)
    cols = [c for c in typed.columns if c not in ("endpoint", "request_query", "fetched_at")]
    return typed.select(*cols)


def conform_records(api: DataFrame) -> DataFrame:
    """Landed lap records aligned to the stored laps columns."""
    recs = endpoint_records(successful(api), "laps")
    return recs.select("response_id", "ordinal", *LAPS_STORED_COLUMNS)


def landed_laps(api: DataFrame) -> DataFrame:
    """Lap records of the latest successful responses in the stored layout; one per lap key, the
    first in load order."""
    key = ENDPOINT_KEYS["laps"]
    recs = latest_endpoint_records(api, "laps")
    recs = recs.where(F.col("driver_number").isNotNull() & F.col("session_key").isNotNull()
                      & F.col("lap_number").isNotNull())
    first = first_by_order(recs, key, body_order(),
                           columns=[c for c in LAPS_STORED_COLUMNS if c not in key])
    return first.select(*LAPS_STORED_COLUMNS)


def insert_new_rows(api: DataFrame, laps: DataFrame) -> DataFrame:
    """Landed laps whose key is not stored yet. Existing rows win, so loading the same responses
    again adds nothing."""
    key, first = ENDPOINT_KEYS["laps"], landed_laps(api)
    fresh = first.join(stored_keys_for(laps, first, key), key, "left_anti")
    return fresh.select(*LAPS_STORED_COLUMNS)


def append_new_rows(batch: DataFrame, target_path: str, keys: list[str]) -> DataFrame:
    """Append to a stored Parquet table only the rows whose key it lacks.

    Returns the appended rows. Rows are first reduced to one per key (the
    batch order is the caller's concern); the anti join against the stored
    keys makes a retried or repeated batch append nothing."""
    spark = batch.sparkSession
    try:
        stored = spark.read.parquet(target_path)
        fresh = batch.join(stored_keys_for(stored, batch, keys), keys, "left_anti")
    except Exception as exc:  # first load: the table does not exist yet
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
        fresh = batch
    fresh = fresh.dropDuplicates(keys)
    fresh.write.mode("append").parquet(target_path)
    return fresh


def read_additions(spark: SparkSession, target: str) -> DataFrame | None:
    """All rows that ``write_additions`` has put below ``target``; None if there is nothing yet."""
    try:
        return spark.read.parquet(f"{target.rstrip('/')}/*")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def write_additions(batch: DataFrame, keys: list[str], target: str) -> DataFrame:
    """Write the rows whose key ``target`` does not hold yet to a new folder below
    it, beside the table they extend, and return the written rows. The same
    batch written again adds nothing."""
    spark = batch.sparkSession
    fresh = batch.dropDuplicates(keys)
    earlier = read_additions(spark, target)
    if earlier is not None:
        fresh = fresh.join(stored_keys_for(earlier, batch, keys), keys, "left_anti")
    path = f"{target.rstrip('/')}/{uuid.uuid4().hex}"
    fresh.select(*batch.columns).write.parquet(path)
    return spark.read.schema(batch.schema).parquet(path)


# --- ledger ----------------------------------------------------------------------

def most_common_meeting(recs: DataFrame) -> DataFrame:
    """Per response: the most common non-NULL meeting_key of its records
    (ties: smallest)."""
    counts = (recs.where(F.col("meeting_key").isNotNull())
              .groupBy("response_id", "meeting_key").agg(F.count(F.lit(1)).alias("n")))
    return first_by_order(counts, ["response_id"], [-F.col("n"), F.col("meeting_key")],
                          columns=["meeting_key"])


def loaded_triples(api: DataFrame) -> DataFrame:
    """(meeting_key, session_key, table_name) of each latest successful
    per-session response with a non-empty body; meeting_key is NULL when no
    record names one."""
    recs = latest_records(api.where(F.col("endpoint").isin(PER_SESSION_ENDPOINTS))).withColumn(
        "meeting_key", F.get_json_object("record", "$.meeting_key").try_cast("long"))
    return (recs.select("response_id", F.col("endpoint").alias("table_name"),
                        request_param("session_key").alias("session_key")).dropDuplicates()
            .join(most_common_meeting(recs), "response_id", "left")
            .select("meeting_key", "session_key", "table_name").dropDuplicates())


def upsert_ledger(ledger: DataFrame, loaded: DataFrame, at) -> DataFrame:
    """Next ledger version: loaded triples get ``last_ingested = at``, other
    stored entries keep their value, new triples are added."""
    keys = ["meeting_key", "session_key", "table_name"]
    fresh = loaded.select(*keys).dropDuplicates().withColumn(
        "last_ingested", F.lit(at).cast("timestamp"))
    # NULL keys meet too, so a triple without a meeting keeps one row.
    old, new = ledger.select(*keys, "last_ingested").alias("old"), fresh.alias("new")
    same = [F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in keys]
    return old.join(new, same, "left_anti").unionByName(fresh)


def pending_by_ledger(sessions: DataFrame, api: DataFrame, ledger: DataFrame,
                      tables: list[str] = PER_SESSION_ENDPOINTS) -> DataFrame:
    """Every (table, meeting, session) not yet in the ledger, over stored and
    landed sessions. The table list is attached by exploding a literal array,
    not by a cross join."""
    stored = sessions.select("meeting_key", "session_key")
    landed = endpoint_records(successful(api), "sessions").where(F.col("session_key").isNotNull())
    landed = first_by_order(landed, ["session_key"],
                            [-F.unix_micros("fetched_at"), -F.col("response_id"), F.col("ordinal")],
                            columns=["meeting_key"])
    landed = landed.join(stored.select("session_key"), "session_key", "left_anti")
    every = stored.unionByName(landed.select("meeting_key", "session_key"))
    wanted = every.withColumn("table_name", F.explode(F.array(*[F.lit(t) for t in tables])))
    keys = ["table_name", "meeting_key", "session_key"]
    return (wanted.join(ledger.select(*keys), keys, "left_anti").select(*keys).dropDuplicates())


# --- read-through of sessions ---------------------------------------------------------

def read_through_sessions(sessions: DataFrame, api: DataFrame) -> DataFrame:
    """Each landed meeting's sessions: the stored ones if the meeting has any,
    else the records of its latest landed sessions response."""
    meetings = (latest_endpoint_records(api, "meetings").where(F.col("meeting_key").isNotNull())
                .select("meeting_key").dropDuplicates())
    stored = (sessions.select("meeting_key", "session_key", "session_name",
                              parse_instant("date_start").alias("date_start"))
              .join(meetings, "meeting_key", "left_semi")
              .withColumn("source", F.lit("stored")))
    landed = (latest_endpoint_records(api, "sessions")
              .withColumn("meeting_key", request_param("meeting_key"))
              .where(F.col("session_key").isNotNull())
              .join(meetings, "meeting_key", "left_semi")
              .join(stored.select("meeting_key").dropDuplicates(), "meeting_key", "left_anti"))
    landed = first_by_order(landed, ["meeting_key", "session_key"],
                            [F.col("response_id"), F.col("ordinal")],
                            columns=["session_name", "date_start"])
    landed = landed.select("meeting_key", "session_key", "session_name",
                           parse_instant("date_start").alias("date_start"),
                           F.lit("landed").alias("source"))
    cols = ["meeting_key", "session_key", "source", "session_name", "date_start"]
    return stored.select(*cols).unionByName(landed.select(*cols))


# --- weather --------------------------------------------------------------------------

def session_weather_summary(api: DataFrame) -> DataFrame:
    """Per session: readings, temperature ranges, mean humidity, rain, wind."""
    recs = latest_records(api, "weather")
    fields = ["session_key", "meeting_key", "date", "air_temperature", "humidity", "pressure",
              "rainfall", "track_temperature", "wind_direction", "wind_speed"]
    distinct = recs.select(*fields).dropDuplicates()
    return (distinct.where(F.col("session_key").isNotNull())
            .groupBy("session_key")
            .agg(F.count_distinct("date").alias("n_readings"),
                 F.min("air_temperature").alias("min_air"),
                 F.max("air_temperature").alias("max_air"),
                 F.min("track_temperature").alias("min_track"),
                 F.max("track_temperature").alias("max_track"),
                 F.avg("humidity").alias("mean_humidity"),
                 F.bool_or(F.col("rainfall") > 0).alias("any_rain"),
                 F.max("wind_speed").alias("max_wind")))


# --- targeted reloads -------------------------------------------------------------------

def backfilled_sessions(api: DataFrame, drivers: DataFrame, session_keys: list[int] | None = None) -> DataFrame:
    """The listed sessions with their meetings; by default every session with a
    roster and a landed pit response."""
    sessions = drivers.select("session_key", "meeting_key").where("session_key is not null").dropDuplicates(["session_key"])
    if session_keys is not None:
        return sessions.where(F.col("session_key").isin([int(k) for k in session_keys]))
    landed = successful(api).where("endpoint = 'pit'").select(request_param("session_key").alias("session_key"))
    return sessions.join(landed, "session_key", "left_semi")


def pit_backfill(api: DataFrame, pit: DataFrame, drivers: DataFrame,
                 session_keys: list[int] | None = None) -> DataFrame:
    """Pit stops of the listed sessions' latest pit responses that are not
    stored yet, bypassing the ledger. Records with a NULL key or no roster
    entry are rejected; a key loads once, first in body order."""
    key = ["session_key", "driver_number", "date"]
    recs = latest_endpoint_records(api, "pit").withColumn("_req_session", request_param("session_key"))
    roster = drivers.select("session_key", "driver_number").dropDuplicates()
    if session_keys is None:
        recs = recs.join(roster.select(F.col("session_key").alias("_req_session"))
                             .dropDuplicates(), "_req_session", "left_semi")
    else:
        recs = recs.where(F.col("_req_session").isin([int(k) for k in session_keys]))
    ok = recs.where(F.col("driver_number").isNotNull() & F.col("session_key").isNotNull()
                    & F.col("date").isNotNull()).join(roster, ["session_key", "driver_number"],
                                                      "left_semi")
    first = first_by_order(ok, key, body_order(), columns=["meeting_key", "pit_duration", "lap_number"])
    fresh = first.join(stored_keys_for(pit, first, key), key, "left_anti")
    return fresh.select("driver_number", "session_key", "meeting_key", "date", "pit_duration",
                        "lap_number")


def race_interval_load(api: DataFrame, sessions: DataFrame,
                       intervals: DataFrame | None = None) -> DataFrame:
    """Interval gaps of race drivers that have none stored yet: each pending
    (session, driver) request loads its latest successful response; a key
    loads once, first in body order."""
    races = sessions.where(F.col("session_name") == "Race").select("session_key")
    landed_races = (endpoint_records(successful(api), "sessions")
                    .where(F.col("session_name") == "Race").select("session_key"))
    race_keys = races.unionByName(landed_races).dropDuplicates()
    iv = (latest_endpoint_records(api, "intervals")
          .withColumn("_s", request_param("session_key"))
          .withColumn("_d", request_param("driver_number").cast("int"))
          .where(F.col("_s").isNotNull() & F.col("_d").isNotNull())
          .join(race_keys.select(F.col("session_key").alias("_s")), "_s", "left_semi"))
    if intervals is not None:
        done = intervals.select(F.col("session_key").alias("_s"),
                                F.col("driver_number").alias("_d")).dropDuplicates()
        iv = iv.join(done, ["_s", "_d"], "left_anti")
    recs = iv.where(
        F.col("session_key").isNotNull() & F.col("driver_number").isNotNull()
        & F.col("date").isNotNull())
    key = ["session_key", "driver_number", "date"]
    first = first_by_order(recs, key, body_order(), columns=["meeting_key", "gap_to_leader", "interval"])
    return first.select("driver_number", "session_key", "meeting_key", "date",
                        "gap_to_leader", "interval")


# --- incremental load -------------------------------------------------------------------

@dataclass
class LoadPlan:
    """Lazy results of one incremental load. ``settled`` names the records
    (response_id, ordinal) that are stored after it, or were already."""
    report: DataFrame
    inserts: dict[str, DataFrame]
    rejects: DataFrame
    loaded: DataFrame
    settled: DataFrame


def _classify(recs: DataFrame, endpoint: str, stored: DataFrame | None,
              parent_keys: DataFrame | None, parent_cols: list[str]) -> DataFrame:
    """Mark each record inserted, duplicate or rejected."""
    keys = ENDPOINT_KEYS[endpoint]
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    marked = recs.withColumn("_null_key", null_key)
    if parent_keys is not None:
        p = parent_keys.select(*parent_cols).dropDuplicates().withColumn("_has_parent", F.lit(True))
        marked = marked.join(p, parent_cols, "left").withColumn(
            "_has_parent", F.coalesce("_has_parent", F.lit(False)))
    else:
        marked = marked.withColumn("_has_parent", F.lit(True))
    if stored is not None:
        s = stored_keys_for(stored, recs, keys).dropDuplicates().withColumn("_stored", F.lit(True))
        marked = marked.join(s, keys, "left").withColumn("_stored", F.coalesce("_stored", F.lit(False)))
    else:
        marked = marked.withColumn("_stored", F.lit(False))
    ok = ~F.col("_null_key") & F.col("_has_parent")
    # Rank only among accepted records: a rejected record never takes the
    # insert from a later valid record with the same key.
    marked = marked.withColumn("_ok", ok)
    w = Window.partitionBy(*keys, "_ok").orderBy(*body_order())
    first = F.when(F.col("_ok"), F.row_number().over(w)) == 1
    status = (F.when(F.col("_null_key"), "rejected_null_key")
              .when(~F.col("_has_parent"), "rejected_missing_parent")
              .when(F.col("_stored") | ~first, "duplicate")
              .otherwise("inserted"))
    return marked.withColumn("_status", status).drop("_ok")


def incremental_load(api: DataFrame, stored: dict[str, DataFrame], ledger: DataFrame,
                     landed: DataFrame | None = None, cut="materialize",
                     quarantine: DataFrame | None = None) -> LoadPlan:
    """Plan one incremental load of the latest successful responses.

    ``stored`` maps endpoint names to the stored tables (missing entries are
    empty tables). Meetings load first, then sessions of meetings without
    stored sessions, then rosters, then the per-session tables whose
    (meeting, session, table) is not yet in the ledger. A record is rejected
    for a NULL key column or a parent missing after this load; others insert
    unless their key is stored or came earlier in load order. Records that an
    earlier load put in ``quarantine`` because their parent was missing are
    tried again, whatever the ledger says.

    The latest records (``landed``, computed when not given) and each
    table's classified records are written once to the shared folder
    (``cut``, default :func:`gridwalk.session.materialize`; ``None`` keeps
    the plan lazy): every endpoint branch then decodes small record texts
    instead of re-parsing the large response bodies, and child tables, the
    report, the inserts and the quarantine read one written result instead of
    re-planning the parent chain each time.
    """
    if cut == "materialize":
        from gridwalk.session import materialize as cut
    recs_all = landed if landed is not None else latest_records(api)
    if cut is not None and landed is None:
        recs_all = cut(recs_all, "landed-records")
    classified: dict[str, DataFrame] = {}
    inserted: dict[str, DataFrame] = {}

    def universe(endpoint: str, cols: list[str]) -> DataFrame:
        parts = []
        if stored.get(endpoint) is not None:
            parts.append(stored[endpoint].select(*cols))
        if endpoint in inserted:
            parts.append(inserted[endpoint].select(*cols))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def run(endpoint: str, recs: DataFrame, report_meeting: Column, report_session: Column):
        recs = recs.select("*", report_meeting.alias("_report_meeting"),
                           report_session.alias("_report_session"))
        recs = conform(typed_records(recs, endpoint), endpoint)
        parent = ENDPOINT_PARENT.get(endpoint)
        parent_keys = universe(parent[0], parent[1]) if parent else None
        c = _classify(recs, endpoint, stored.get(endpoint), parent_keys, parent[1] if parent else [])
        if cut is not None:
            c = cut(c.drop("record"), f"classified-{endpoint}")
        classified[endpoint] = c
        inserted[endpoint] = c.where(F.col("_status") == "inserted").drop(
            "_null_key", "_has_parent", "_stored", "_status", "_report_meeting", "_report_session")

    run("meetings", recs_all.where(F.col("endpoint") == "meetings"),
        F.lit(None).cast("long"), F.lit(None).cast("long"))

    sess_recs = recs_all.where(F.col("endpoint") == "sessions").withColumn(
        "_m", request_param("meeting_key"))
    if stored.get("sessions") is not None:
        stored_meetings = stored["sessions"].select(F.col("meeting_key").alias("_m")).dropDuplicates()
        sess_recs = sess_recs.join(stored_meetings, "_m", "left_anti")
    run("sessions", sess_recs, F.col("_m"), F.lit(None).cast("long"))

    session_meeting = universe("sessions", ["session_key", "meeting_key"]).dropDuplicates(["session_key"])
    per_session = (recs_all.where(F.col("endpoint").isin(PER_SESSION_ENDPOINTS))
                   .withColumn("_s", request_param("session_key"))
                   .join(session_meeting.select(F.col("session_key").alias("_s"),
                                                F.col("meeting_key").alias("_m")), "_s", "left"))
    done = ledger.select(F.col("meeting_key").alias("_m"), F.col("session_key").alias("_s"),
                         F.col("table_name").alias("endpoint"))
    keys = ["_m", "_s", "endpoint"]
    pending = per_session.join(done, keys, "left_anti")
    if quarantine is not None:
        waiting = quarantine.where("reason = 'missing_parent'").select("response_id", "ordinal")
        pending = pending.unionByName(per_session.join(done, keys, "left_semi")
                                      .join(waiting, ["response_id", "ordinal"], "left_semi"))
    per_session = pending
    for endpoint in ["drivers", "laps", "pit", "stints", "position", "race_control"]:
        run(endpoint, per_session.where(F.col("endpoint") == endpoint), F.col("_m"), F.col("_s"))

    reports, rejects, settled = [], [], []
    for endpoint, c in classified.items():
        st = F.col("_status")
        reports.append(c.groupBy(F.lit(endpoint).alias("table_name"),
                                 F.col("_report_meeting").alias("meeting_key"),
                                 F.col("_report_session").alias("session_key"))
                       .agg(F.count(F.lit(1)).alias("records"),
                            F.count(F.when(st == "inserted", 1)).alias("inserted"),
                            F.count(F.when(st == "duplicate", 1)).alias("duplicates"),
                            F.count(F.when(st.startswith("rejected"), 1)).alias("rejected")))
        rejects.append(c.where(st.startswith("rejected")).select(
            F.lit(endpoint).alias("endpoint"), "response_id", "ordinal",
            F.regexp_replace(st, "^rejected_", "").alias("reason")))
        settled.append(c.where(~st.startswith("rejected")).select("response_id", "ordinal"))
    report, reject_df, settled_df = (functools.reduce(DataFrame.unionByName, x) for x in (reports, rejects, settled))
    # A table counts as loaded once it stores something.
    loaded = (report.where(F.col("table_name").isin(PER_SESSION_ENDPOINTS)
                           & (F.col("inserted") + F.col("duplicates") > 0))
              .select("meeting_key", "session_key", "table_name"))
    return LoadPlan(report=report, inserts=inserted, rejects=reject_df, loaded=loaded, settled=settled_df)


def apply_load(plan: LoadPlan, target_dir: str, quarantine_path: str, ledger: DataFrame,
               ledger_out: str, at) -> None:
    """Write one planned load: inserts first, rejected records to quarantine,
    and only then the next ledger version (to a new folder, never over the
    one read). A stop before the ledger write leaves the triples pending, and
    the rerun finds their keys stored, so it appends nothing twice."""
    for endpoint, rows in plan.inserts.items():
        keys = ENDPOINT_KEYS[endpoint]
        cols = [c for c in rows.columns if c not in ("endpoint", "request_query", "fetched_at",
                                                     "response_id", "ordinal")]
        append_new_rows(rows.select(*cols), f"{target_dir.rstrip('/')}/{ENDPOINT_TABLE[endpoint]}", keys)
    append_new_rows(plan.rejects, quarantine_path, ["response_id", "ordinal"])
    upsert_ledger(ledger, plan.loaded, at).write.mode("errorifexists").parquet(ledger_out)


def load_landed(api: DataFrame, stored: dict[str, DataFrame], ledger: DataFrame, store: LoadStore, at) -> LoadPlan:
    """Load the landed responses into ``store``, continuing where its last load ended.

    ``stored`` and ``ledger`` are what there was before the first load. The stored
    rows, the ledger and the rejected records that earlier loads left in the store
    add to them, so loading the same responses again inserts nothing, and a record
    whose parent has come meanwhile is stored. The new rows, the records still
    rejected and the next ledger become visible together.
    """
    ledger = store.with_newest(ledger, LEDGER)
    rejected = store.read_newest(QUARANTINE)
    known = {e: store.with_stored(stored.get(e), table) for e, table in ENDPOINT_TABLE.items()}
    plan = incremental_load(api, {e: rows for e, rows in known.items() if rows is not None}, ledger, quarantine=rejected)
    tables = {ENDPOINT_TABLE[e]: rows.drop("endpoint", "request_query", "fetched_at", "response_id", "ordinal")
              for e, rows in plan.inserts.items()}
    rejects = plan.rejects
    if rejected is not None:
        rejects = rejected.unionByName(rejects).dropDuplicates().join(plan.settled, ["response_id", "ordinal"], "left_anti")
    store.write({**tables, QUARANTINE: rejects.select("endpoint", "response_id", "ordinal", "reason"),
                 LEDGER: upsert_ledger(ledger, plan.loaded, at)}, by_session=SESSION_TABLES)
    return plan


# --- the same results stated in SQL (DuckDB, stored tables as views) ----------
_LAPS_FIELDS = ", ".join(
    (f"lower({field_sql(f.name, f.dataType)}) AS {f.name}" if f.name == "is_pit_out_lap"
     else f"{field_sql(f.name, f.dataType)} AS {f.name}")
    for f in RECORD_SCHEMAS["laps"].fields)
_LAPS_OUT = ", ".join(LAPS_STORED_COLUMNS)

READ_LANDED_RECORDS_SQL = f"""
WITH {RESPONSES_CTE}
SELECT response_id, CAST(ordinal AS INTEGER) AS ordinal, {typed_fields_sql('race_control')}
FROM ok_recs WHERE endpoint = 'race_control'
"""

CONFORM_RECORDS_SQL = f"""
WITH {RESPONSES_CTE}
SELECT response_id, CAST(ordinal AS INTEGER) AS ordinal, {_LAPS_FIELDS}
FROM ok_recs WHERE endpoint = 'laps'
"""

INSERT_NEW_ROWS_SQL = f"""
WITH {RESPONSES_CTE},
c AS (SELECT fetched_at, response_id, ordinal, {_LAPS_FIELDS}
      FROM latest_recs WHERE endpoint = 'laps'),
f AS (SELECT *, row_number() OVER (PARTITION BY session_key, driver_number, lap_number
                                   ORDER BY fetched_at, response_id, ordinal) AS rn
      FROM c WHERE driver_number IS NOT NULL AND session_key IS NOT NULL
                AND lap_number IS NOT NULL)
SELECT {_LAPS_OUT} FROM f
WHERE rn = 1 AND NOT EXISTS (
  SELECT 1 FROM laps l WHERE l.session_key = f.session_key
    AND l.driver_number = f.driver_number AND l.lap_number = f.lap_number)
"""

PENDING_BY_LEDGER_SQL = f"""
WITH {RESPONSES_CTE},
landed AS (
  SELECT {field_sql('meeting_key', RECORD_SCHEMAS['sessions']['meeting_key'].dataType)} AS meeting_key,
         {field_sql('session_key', RECORD_SCHEMAS['sessions']['session_key'].dataType)} AS session_key,
         fetched_at, response_id, ordinal
  FROM ok_recs WHERE endpoint = 'sessions'),
l1 AS (
  SELECT meeting_key, session_key FROM (
    SELECT *, row_number() OVER (PARTITION BY session_key
                                 ORDER BY fetched_at DESC, response_id DESC, ordinal) AS rn
    FROM landed WHERE session_key IS NOT NULL)
  WHERE rn = 1 AND session_key NOT IN (SELECT session_key FROM sessions)),
every AS (SELECT meeting_key, session_key FROM sessions
          UNION ALL SELECT meeting_key, session_key FROM l1),
t AS (SELECT * FROM (VALUES ('drivers'), ('laps'), ('pit'), ('position'), ('race_control'),
                            ('stints')) v(table_name))
SELECT DISTINCT t.table_name, e.meeting_key, e.session_key
FROM every e, t
WHERE NOT EXISTS (SELECT 1 FROM ingestion_logs g WHERE g.table_name = t.table_name
                    AND g.meeting_key = e.meeting_key AND g.session_key = e.session_key)
"""

READ_THROUGH_SESSIONS_SQL = f"""
WITH {RESPONSES_CTE},
meets AS (SELECT DISTINCT m FROM (
  SELECT {field_sql('meeting_key', RECORD_SCHEMAS['meetings']['meeting_key'].dataType)} AS m
  FROM latest_recs WHERE endpoint = 'meetings') WHERE m IS NOT NULL),
stored AS (
  SELECT meeting_key, session_key, 'stored' AS source, session_name,
         timezone('UTC', try_cast(trim(date_start) AS TIMESTAMPTZ)) AS date_start
  FROM sessions WHERE meeting_key IN (SELECT m FROM meets)),
landed AS (
  SELECT {request_param_sql('meeting_key')} AS meeting_key,
         {field_sql('session_key', RECORD_SCHEMAS['sessions']['session_key'].dataType)} AS session_key,
         json_extract_string(e, '$.session_name') AS session_name,
         json_extract_string(e, '$.date_start') AS date_text, response_id, ordinal
  FROM latest_recs WHERE endpoint = 'sessions'),
l2 AS (
  SELECT *, row_number() OVER (PARTITION BY meeting_key, session_key
                               ORDER BY response_id, ordinal) AS rn
  FROM landed
  WHERE session_key IS NOT NULL AND meeting_key IN (SELECT m FROM meets)
    AND meeting_key NOT IN (SELECT meeting_key FROM stored))
SELECT meeting_key, session_key, source, session_name, date_start FROM stored
UNION ALL
SELECT meeting_key, session_key, 'landed', session_name,
       timezone('UTC', try_cast(trim(date_text) AS TIMESTAMPTZ))
FROM l2 WHERE rn = 1
"""

SESSION_WEATHER_SUMMARY_SQL = f"""
WITH {RESPONSES_CTE},
w AS (SELECT DISTINCT {typed_fields_sql('weather')} FROM latest_recs WHERE endpoint = 'weather')
SELECT session_key, count(DISTINCT date) AS n_readings,
       min(air_temperature) AS min_air, max(air_temperature) AS max_air,
       min(track_temperature) AS min_track, max(track_temperature) AS max_track,
       avg(humidity) AS mean_humidity, bool_or(rainfall > 0) AS any_rain,
       max(wind_speed) AS max_wind
FROM w WHERE session_key IS NOT NULL GROUP BY session_key
"""

PIT_BACKFILL_SQL = f"""
WITH {RESPONSES_CTE},
roster AS (SELECT DISTINCT session_key, driver_number FROM drivers),
resp AS (SELECT * FROM latest_recs
         WHERE endpoint = 'pit' AND {request_param_sql('session_key')}
               IN (SELECT session_key FROM roster)),
recs AS (SELECT fetched_at, response_id, ordinal, {typed_fields_sql('pit')} FROM resp),
okr AS (SELECT * FROM recs r
        WHERE driver_number IS NOT NULL AND session_key IS NOT NULL AND date IS NOT NULL
          AND EXISTS (SELECT 1 FROM roster d WHERE d.session_key = r.session_key
                        AND d.driver_number = r.driver_number)),
f AS (SELECT *, row_number() OVER (PARTITION BY session_key, driver_number, date
                                   ORDER BY fetched_at, response_id, ordinal) AS rn FROM okr)
SELECT driver_number, session_key, meeting_key, date, pit_duration, lap_number FROM f
WHERE rn = 1 AND NOT EXISTS (
  SELECT 1 FROM pit p WHERE p.session_key = f.session_key AND p.driver_number = f.driver_number
    AND timezone('UTC', p.date) = f.date)
"""

RACE_INTERVAL_LOAD_SQL = f"""
WITH {RESPONSES_CTE},
races AS (
  SELECT session_key FROM sessions WHERE session_name = 'Race'
  UNION
  SELECT {field_sql('session_key', RECORD_SCHEMAS['sessions']['session_key'].dataType)}
  FROM ok_recs WHERE endpoint = 'sessions' AND json_extract_string(e, '$.session_name') = 'Race'),
iv AS (SELECT * FROM latest_recs
       WHERE endpoint = 'intervals'
         AND {request_param_sql('driver_number')} IS NOT NULL
         AND {request_param_sql('session_key')} IN (SELECT session_key FROM races)),
recs AS (SELECT fetched_at, response_id, ordinal, {typed_fields_sql('intervals')} FROM iv),
f AS (SELECT *, row_number() OVER (PARTITION BY session_key, driver_number, date
                                   ORDER BY fetched_at, response_id, ordinal) AS rn
      FROM recs WHERE session_key IS NOT NULL AND driver_number IS NOT NULL AND date IS NOT NULL)
SELECT driver_number, session_key, meeting_key, date, gap_to_leader, "interval" FROM f WHERE rn = 1
"""


# --- writing targeted reloads ---------------------------------------------------------

def ledger_rows(rows: DataFrame, table_name: str, at, with_driver: bool = False) -> DataFrame:
    """One ledger row per loaded (meeting, session[, driver]) of ``rows``."""
    keys = ["meeting_key", "session_key"] + (["driver_number"] if with_driver else [])
    return (rows.select(*keys).dropDuplicates()
            .withColumn("table_name", F.lit(table_name))
            .withColumn("last_ingested", F.lit(at).cast("timestamp")))


def write_new_version(df: DataFrame, path: str) -> None:
    """Write a table version to a new folder; an existing folder is an error,
    so the version that was read is never overwritten."""
    df.write.mode("errorifexists").parquet(path)


def apply_interval_load(rows: DataFrame, intervals_path: str, ledger: DataFrame | None,
                        ledger_out: str, at) -> DataFrame:
    """Append interval rows (unseen keys only), then write the next version of
    the per-driver ledger with a row per loaded (meeting, session, driver)."""
    appended = append_new_rows(rows, intervals_path, ["session_key", "driver_number", "date"])
    fresh = ledger_rows(rows, "intervals", at, with_driver=True)
    keys = ["meeting_key", "session_key", "driver_number", "table_name"]
    nxt = fresh if ledger is None else (
        ledger.join(fresh.select(*keys), keys, "left_anti").unionByName(fresh))
    write_new_version(nxt, ledger_out)
    return appended


def apply_pit_backfill(rows: DataFrame, pit_path: str, ledger: DataFrame, ledger_out: str, at,
                       sessions: DataFrame) -> DataFrame:
    """Append backfilled pit stops, then refresh the pit ledger row of every
    listed session (``sessions``: meeting_key, session_key)."""
    appended = append_new_rows(rows, pit_path, ["session_key", "driver_number", "date"])
    refreshed = sessions.select("meeting_key", "session_key").withColumn("table_name", F.lit("pit"))
    write_new_version(upsert_ledger(ledger, refreshed, at), ledger_out)
    return appended


# The incremental load report stated in SQL. Per endpoint: the key
# columns, the parent and its columns, the stored table and the record
# fields needed to classify records.
_LOAD_SPECS = [
    ("meetings", ["meeting_key"], None, [], "meetings", "meetings"),
    ("sessions", ["session_key"], "meetings", ["meeting_key"], "sessions", "sessions"),
    ("drivers", ["session_key", "driver_number"], "sessions", ["session_key"], "drivers", "drivers"),
    ("laps", ["session_key", "driver_number", "lap_number"], "drivers",
     ["session_key", "driver_number"], "laps", "laps"),
    ("pit", ["session_key", "driver_number", "date"], "drivers", ["session_key", "driver_number"],
     "pit", "pit"),
    ("stints", ["session_key", "driver_number", "stint_number"], "drivers",
     ["session_key", "driver_number"], "stints", "stints"),
    ("position", ["session_key", "driver_number", "date"], "drivers",
     ["session_key", "driver_number"], "positions", "position"),
    ("race_control", ["session_key", "driver_number", "date"], "drivers",
     ["session_key", "driver_number"], None, "race_control"),
]


def _load_sql() -> str:
    ctes = [RESPONSES_CTE]
    ctes.append(f"""
sess_recs AS (
  SELECT l.*, {request_param_sql('meeting_key')} AS rm, CAST(NULL AS BIGINT) AS rs
  FROM latest_recs l
  WHERE endpoint = 'sessions' AND NOT EXISTS (
    SELECT 1 FROM sessions x WHERE x.meeting_key = {request_param_sql('meeting_key')}))""")
    ctes.append("""
meet_recs AS (SELECT l.*, CAST(NULL AS BIGINT) AS rm, CAST(NULL AS BIGINT) AS rs
              FROM latest_recs l WHERE endpoint = 'meetings')""")
    reports = []
    for endpoint, keys, parent, pcols, stored, schema_name in _LOAD_SPECS:
        fields = sorted(set(keys) | set(pcols))
        schema = RECORD_SCHEMAS[schema_name]
        typed = ", ".join(
            (f"timezone('UTC', try_cast(trim({field_sql(f, schema[f].dataType)}) AS TIMESTAMPTZ))"
             if f == "date" else field_sql(f, schema[f].dataType)) + f" AS {f}" for f in fields)
        if endpoint == "meetings":
            source = "meet_recs"
        elif endpoint == "sessions":
            source = "sess_recs"
        else:
            source = f"(SELECT * FROM per_session WHERE endpoint = '{endpoint}')"
        null_key = " OR ".join(f"r.{k} IS NULL" for k in keys)
        has_parent = ("true" if parent is None else
                      f"EXISTS (SELECT 1 FROM {parent}_universe p WHERE "
                      + " AND ".join(f"p.{c} = r.{c}" for c in pcols) + ")")
        stored_match = " AND ".join(
            (f"timezone('UTC', s.{k}) = r.{k}" if k == "date" else f"s.{k} = r.{k}") for k in keys)
        is_stored = "false" if stored is None else \
            f"EXISTS (SELECT 1 FROM {stored} s WHERE {stored_match})"
        part = ", ".join(keys)
        ctes.append(f"""
{endpoint}_mark AS (
  SELECT r.*, ({null_key}) AS null_key, {has_parent} AS has_parent, {is_stored} AS is_stored
  FROM (SELECT fetched_at, response_id, ordinal, rm, rs, {typed} FROM {source}) r),
{endpoint}_cls AS (
  SELECT *, CASE WHEN null_key THEN 'rejected' WHEN NOT has_parent THEN 'rejected'
                 WHEN is_stored OR rn > 1 THEN 'duplicate' ELSE 'inserted' END AS status
  FROM (SELECT *, row_number() OVER (PARTITION BY {part}, (NOT null_key AND has_parent)
                                     ORDER BY fetched_at, response_id, ordinal) AS rn
        FROM {endpoint}_mark))""")
        if endpoint == "meetings":
            ctes.append("""
meetings_universe AS (SELECT meeting_key FROM meetings
                      UNION ALL SELECT meeting_key FROM meetings_cls WHERE status = 'inserted')""")
        if endpoint == "sessions":
            ctes.append(f"""
sessions_universe AS (SELECT session_key, meeting_key FROM sessions
                      UNION ALL SELECT session_key, meeting_key FROM sessions_cls
                      WHERE status = 'inserted'),
su AS (SELECT session_key, min(meeting_key) AS meeting_key FROM sessions_universe
       GROUP BY session_key),
per_session AS (
  SELECT l.*, su.meeting_key AS rm, {request_param_sql('session_key')} AS rs
  FROM latest_recs l LEFT JOIN su ON su.session_key = {request_param_sql('session_key')}
  WHERE l.endpoint IN ('drivers', 'laps', 'pit', 'position', 'race_control', 'stints')
    AND NOT EXISTS (SELECT 1 FROM ingestion_logs g
                    WHERE g.meeting_key = su.meeting_key
                      AND g.session_key = {request_param_sql('session_key')}
                      AND g.table_name = l.endpoint))""")
        if endpoint == "drivers":
            ctes.append("""
drivers_universe AS (SELECT session_key, driver_number FROM drivers
                     UNION ALL SELECT session_key, driver_number FROM drivers_cls
                     WHERE status = 'inserted')""")
        reports.append(f"""
SELECT '{endpoint}' AS table_name, rm AS meeting_key, rs AS session_key, count(*) AS records,
       count(*) FILTER (WHERE status = 'inserted') AS inserted,
       count(*) FILTER (WHERE status = 'duplicate') AS duplicates,
       count(*) FILTER (WHERE status = 'rejected') AS rejected
FROM {endpoint}_cls GROUP BY rm, rs""")
    return "WITH " + ",".join(ctes) + "\n" + "\nUNION ALL".join(reports) + "\n"


INCREMENTAL_LOAD_SQL = _load_sql()


def upsert_ledger_sql(at_sql: str) -> str:
    """The next ledger version stated in SQL, for a load time given as a SQL
    timestamp literal."""
    return f"""
WITH {RESPONSES_CTE},
resp AS (SELECT DISTINCT response_id, endpoint, request_query FROM latest_recs
         WHERE endpoint IN ('drivers', 'laps', 'pit', 'position', 'race_control', 'stints')),
counts AS (
  SELECT response_id, {field_sql('meeting_key', RECORD_SCHEMAS['laps']['meeting_key'].dataType)}
           AS meeting_key, count(*) AS n
  FROM latest_recs GROUP BY ALL),
top AS (SELECT response_id, arg_min(meeting_key, (-n, meeting_key)) AS meeting_key
        FROM counts WHERE meeting_key IS NOT NULL GROUP BY response_id),
loaded AS (SELECT DISTINCT t.meeting_key, {request_param_sql('session_key')} AS session_key,
                  r.endpoint AS table_name
           FROM resp r LEFT JOIN top t ON t.response_id = r.response_id)
SELECT g.meeting_key, g.session_key, g.table_name, g.last_ingested
FROM (SELECT meeting_key, session_key, table_name, timezone('UTC', last_ingested) AS last_ingested
      FROM ingestion_logs) g
WHERE NOT EXISTS (SELECT 1 FROM loaded l WHERE l.meeting_key IS NOT DISTINCT FROM g.meeting_key
                    AND l.session_key = g.session_key AND l.table_name = g.table_name)
UNION ALL
SELECT meeting_key, session_key, table_name, {at_sql} FROM loaded
"""
