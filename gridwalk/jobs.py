"""Named jobs over a folder of stored tables.

Each function takes ``(spark, tables_dir)``, reads the tables it needs from
``tables_dir/<table>.parquet`` and returns the job's result as a DataFrame
(lazy unless the job must write something first, such as a model, a written
training set or a stream sink).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from gridwalk.operators import laps as lap_ops
from gridwalk.operators import stints as stint_ops
from gridwalk.operators import telemetry as tel
from gridwalk.plans import dashboards, features, lap_traces, ledger_repair, models, race_analysis, splits, summaries
from gridwalk.plans.loading import ENDPOINT_TABLE, write_additions, write_new_version
from gridwalk.session import materialize, scratch_path
from gridwalk.sources.load_store import LoadStore
from gridwalk.sources.tables import Tables, stream_table


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature plan over the stored tables (lazy)."""
    t = Tables(spark, tables_dir)
    return features.lap_features(t.laps, t.sessions, t.positions, t.pit, t.stints)


def _training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training-set plan over the stored tables (lazy)."""
    return features.training_set(_features(spark, tables_dir))


# --- laps, stints, sessions -------------------------------------------------

def clean_laps(spark, tables_dir):
    """Typed laps, one row per lap key: instants parsed with their offsets, the out-lap flag
    as boolean; repeated keys keep the least duration."""
    return lap_ops.clean_laps(Tables(spark, tables_dir).laps)


def _replaced(spark, name: str, rows: DataFrame, location: str | None) -> DataFrame:
    """Write ``rows`` as the newest version of a dashboard table and read it back."""
    location = location or scratch_path(spark, "dashboard")
    dashboards.rebuild_dashboard_tables(spark, {name: rows}, location=location)
    return dashboards.read_dashboard_table(spark, location, name)


def best_laps(spark, tables_dir, location: str | None = None):
    """Replace the dashboard table of each driver's fastest lap per session, with the next
    lap's start as the lap's end."""
    return _replaced(spark, "best_laps", lap_ops.best_laps(Tables(spark, tables_dir).laps), location)


def best_lap_speed_trace(spark, tables_dir, location: str | None = None):
    """Replace the dashboard table of the telemetry taken during each driver's best lap, with
    its offset from the lap start."""
    t = Tables(spark, tables_dir)
    trace = tel.best_lap_speed_trace(lap_ops.best_laps(t.laps), t.car_data)
    return _replaced(spark, "best_lap_speed", trace, location)


def session_roster(spark, tables_dir, location: str | None = None):
    """Replace the dashboard list of every session with the drivers entered in it."""
    t = Tables(spark, tables_dir)
    return _replaced(spark, "sessions", dashboards.session_roster(t.sessions, t.drivers), location)


def lap_stint_assignment(spark, tables_dir):
    """Each lap's tyre stint, laps on the current tyre set and tyre age."""
    t = Tables(spark, tables_dir)
    return stint_ops.lap_stint_assignment(t.laps, t.stints)


def parse_session_times(spark, tables_dir):
    """Typed calendar: start and end instants, duration in minutes, local start time."""
    return summaries.parse_session_times(Tables(spark, tables_dir).sessions)


def final_positions(spark, tables_dir):
    """Final classification: every driver's last recorded position per session."""
    return summaries.final_positions(Tables(spark, tables_dir).positions)


def stint_pace(spark, tables_dir):
    """Pace of each tyre stint: laps, timed laps, best and mean lap time."""
    t = Tables(spark, tables_dir)
    return summaries.stint_pace(t.laps, t.stints)


def pit_stop_summary(spark, tables_dir):
    """Pit-lane visits per driver and session: count, timed count, total and shortest time."""
    return summaries.pit_stop_summary(Tables(spark, tables_dir).pit)


def compound_codes(spark, tables_dir):
    """Each stint's tyre compound with its numeric code."""
    return summaries.compound_codes(Tables(spark, tables_dir).stints)


def best_lap_by_circuit_year(spark, tables_dir):
    """Each driver's fastest lap per circuit and season over all session types."""
    t = Tables(spark, tables_dir)
    return summaries.best_lap_by_circuit_year(t.laps, t.sessions)


def lap_time_quantiles(spark, tables_dir):
    """Approximate 10th, 50th and 90th percentile lap times per circuit and session type."""
    t = Tables(spark, tables_dir)
    return summaries.lap_time_quantiles(t.laps, t.sessions)


def speed_quantiles_by_circuit(spark, tables_dir):
    """Approximate median and 95th percentile telemetry speed per circuit, with exact counts
    and maxima."""
    t = Tables(spark, tables_dir)
    return summaries.speed_quantiles_by_circuit(t.car_data, t.sessions)


def time_chunks(spark, tables_dir):
    """Ten-minute telemetry fetch windows per race driver, as the per-driver loader requests
    them."""
    t = Tables(spark, tables_dir)
    return summaries.time_chunks(t.sessions, t.drivers)


def pending_race_drivers(spark, tables_dir):
    """Race drivers with no telemetry stored yet: the per-driver loader's work list."""
    t = Tables(spark, tables_dir)
    return summaries.pending_race_drivers(t.sessions, t.drivers, t.car_data)


# --- telemetry ---------------------------------------------------------------

def telemetry_per_second(spark, tables_dir):
    """Telemetry thinned to the earliest sample per driver and second, with the sample
    count."""
    return tel.earliest_per_second(Tables(spark, tables_dir).car_data)


def position_speed_by_second(spark, tables_dir):
    """Stored position changes with the speed of the same second's earliest telemetry
    sample."""
    t = Tables(spark, tables_dir)
    return tel.position_speed_by_second(t.positions, t.car_data)


def lap_speed_samples(spark, tables_dir):
    """Every telemetry sample placed in the lap during which it was taken."""
    t = Tables(spark, tables_dir)
    return tel.lap_speed_samples(t.laps, t.car_data)


def stored_telemetry_laps(spark, tables_dir, location: str | None = None):
    """Add the telemetry to a store in buckets by session, driver and minute, and summarise
    each lap from there: placing the stored samples in laps doesn't shuffle them."""
    from gridwalk.sources import telemetry_store
    t = Tables(spark, tables_dir)
    stored = telemetry_store.append_telemetry(t.car_data, location or scratch_path(spark, "telemetry"))
    return tel.top_speed_per_lap(t.laps, stored)


def top_speed_per_lap(spark, tables_dir):
    """Per lap with telemetry: top speed, samples, mean throttle, share of braking samples."""
    t = Tables(spark, tables_dir)
    return tel.top_speed_per_lap(t.laps, t.car_data)


def time_slice(spark, tables_dir, end=None, width_seconds: float = 30.0, closed: str = "right"):
    """Trailing telemetry window; without ``end`` it ends at the latest sample."""
    car = Tables(spark, tables_dir).car_data
    if end is None:
        end = car.agg(F.max("date")).first()[0]
    return tel.time_slice(car, end, width_seconds, closed)


# --- features, training set, splits ------------------------------------------

def lap_features(spark, tables_dir, target: str | None = None):
    """Append to the per-lap feature table (tyre, laps on tyre, pit stops, lap deltas, running
    time, race position and gap to the leader) the laps it lacks, and return them."""
    return write_additions(_features(spark, tables_dir), ["session_key", "driver_number", "lap_number"],
                           target or scratch_path(spark, "lap-features"))


def training_set(spark, tables_dir):
    """Next-lap-time training rows: slow, incomplete and unknown-tyre laps dropped, each lap
    labelled with the next lap's time. The set is written once, for all fits to share."""
    return materialize(_training(spark, tables_dir), "training-set")


def drop_slow_laps(spark, tables_dir):
    """Feature rows within 120% of the driver's best at that circuit and season, with the
    best and the ratio."""
    return features.slow_lap_report(_features(spark, tables_dir))


def tyre_index(spark, tables_dir):
    """Tyre levels of the training set, most frequent first."""
    return summaries.tyre_index(_training(spark, tables_dir))


def tyre_one_hot(spark, tables_dir):
    """Each training row's tyre as a one-hot vector with the last level dropped."""
    return summaries.tyre_one_hot(materialize(_training(spark, tables_dir), "training-set"))


def tyre_dummy_columns(spark, tables_dir):
    """One 0/1 column per tyre level for the network's input matrix."""
    training = materialize(_training(spark, tables_dir), "training-set")
    return summaries.tyre_dummy_columns(training)


def row_split(spark, tables_dir):
    """Reproducible 80/20 train/test split of complete feature rows by a hash of the lap
    key."""
    return splits.row_split(_features(spark, tables_dir)).select(
        "session_key", "driver_number", "lap_number", "u", "split")


def group_split(spark, tables_dir):
    """Train/test split of whole (circuit, session) groups of the training set."""
    return splits.group_split(_training(spark, tables_dir))


def split_counts(spark, tables_dir):
    """Train and test row counts under the row, group and held-out-session splits."""
    training = materialize(_training(spark, tables_dir), "training-set")
    return splits.split_counts(training)


def regression_metrics(spark, tables_dir):
    """RMSE, MAE and MSE of the naive forecast 'next lap = this lap', over all and race
    rows."""
    return models.stand_in_metrics(_training(spark, tables_dir))


# --- models ------------------------------------------------------------------

def _group_split_rows(spark, tables_dir):
    """The training set written once to the shared folder, marked with its
    group split; every model fit reads this table."""
    training = materialize(_training(spark, tables_dir), "training-set")
    return splits.with_group_split(training)


def fit_linear(spark, tables_dir):
    """Least-squares model of next lap time fitted on group-split train rows; predictions
    for every row."""
    return models.fit_one(_group_split_rows(spark, tables_dir), "linear")


def fit_forest(spark, tables_dir):
    """Random forest (20 trees, depth 5) of next lap time; predictions for every row."""
    return models.fit_one(_group_split_rows(spark, tables_dir), "forest")


def fit_gbt(spark, tables_dir):
    """Gradient-boosted trees (20 rounds, depth 5, step 0.1) of next lap time; predictions
    for every row."""
    return models.fit_one(_group_split_rows(spark, tables_dir), "gbt")


def fit_tree(spark, tables_dir):
    """One regression tree of depth 5 for next lap time; predictions for every row."""
    return models.fit_one(_group_split_rows(spark, tables_dir), "tree")


def ensemble_mean(spark, tables_dir):
    """Per test row: actual next lap time, the four models' predictions and their mean."""
    return models.ensemble_report(_group_split_rows(spark, tables_dir))


def compare_models_group_split(spark, tables_dir, races_only: bool = False):
    """Test RMSE of the four models and their mean with whole (circuit, session) groups held
    out."""
    return models.compare_models(_group_split_rows(spark, tables_dir), races_only)


def compare_models_holdout(spark, tables_dir, session_key=None, races_only: bool = False):
    """Test RMSE of the four models and their mean with one whole race session held out."""
    training = materialize(_training(spark, tables_dir), "training-set")
    return models.compare_models(splits.with_holdout_split(training, session_key), races_only)


def _current_lap_rows(spark, tables_dir):
    """Row-split feature rows written once to the shared folder."""
    return materialize(splits.row_split(_features(spark, tables_dir)), "row-split")


def current_lap_model(spark, tables_dir, model_path: str | None = None):
    """Fit, save and evaluate the current-lap model; the saved pipeline holds
    the encoders, so it scores raw feature rows."""
    rows = _current_lap_rows(spark, tables_dir)
    model = models.fit_current_lap_model(rows)
    path = model_path or scratch_path(spark, "current-lap-model")
    models.save_model(model, path)
    return models.current_lap_report(models.load_model(path), rows)


def predict_next_lap(spark, tables_dir, model_path: str | None = None):
    """Score the row-split population with the saved current-lap model
    (fitted and saved first when no model path is given)."""
    rows = _current_lap_rows(spark, tables_dir)
    if model_path is None:
        model_path = scratch_path(spark, "current-lap-model")
        models.save_model(models.fit_current_lap_model(rows), model_path)
    return models.score_current_lap(models.load_model(model_path), rows)


# --- landed responses and loads ---------------------------------------------------

def read_landed_records(spark, tables_dir):
    """Landed race-control responses flattened to typed rows, one per record."""
    from gridwalk.plans import loading
    return loading.read_landed_records(Tables(spark, tables_dir).api_responses, "race_control")


def endpoint_sample(spark, tables_dir):
    """The first 50 landed records per endpoint, the sample a schema draft starts from."""
    from gridwalk.operators import profile
    return profile.endpoint_sample(Tables(spark, tables_dir).api_responses)


def profile_value_types(spark, tables_dir):
    """Per endpoint and field, how many landed values look like integers, decimals, dates or
    text."""
    from gridwalk.operators import profile
    return profile.profile_value_types(Tables(spark, tables_dir).api_responses)


def infer_schema(spark, tables_dir):
    """A draft SQL type for every field of every landed endpoint."""
    from gridwalk.operators import profile
    return profile.infer_schema(Tables(spark, tables_dir).api_responses)


def conform_records(spark, tables_dir):
    """Landed lap records aligned to the stored laps columns."""
    from gridwalk.plans import loading
    return loading.conform_records(Tables(spark, tables_dir).api_responses)


def insert_new_rows(spark, tables_dir, target: str | None = None):
    """Insert the landed lap records whose lap key is not stored yet, below ``target`` beside
    the stored laps, and return them."""
    from gridwalk.plans import loading
    t = Tables(spark, tables_dir)
    return write_additions(loading.insert_new_rows(t.api_responses, t.laps),
                           ["session_key", "driver_number", "lap_number"], target or scratch_path(spark, "laps"))


def upsert_ledger(spark, tables_dir, at=None):
    """Write the next ledger version after loading the latest landed responses; ``at``
    defaults to the current instant, fixed once for the whole job."""
    import datetime as dt

    from gridwalk.plans import loading
    t = Tables(spark, tables_dir)
    at = at or dt.datetime.now(dt.timezone.utc)
    return materialize(loading.upsert_ledger(t.ingestion_logs, loading.loaded_triples(t.api_responses), at), "ledger")


def pending_by_ledger(spark, tables_dir):
    """Every (table, meeting, session) still to load according to the load ledger."""
    from gridwalk.plans import loading
    t = Tables(spark, tables_dir)
    return loading.pending_by_ledger(t.sessions, t.api_responses, t.ingestion_logs)


def read_through_sessions(spark, tables_dir):
    """Each landed meeting's sessions: stored ones if any, else the landed ones."""
    from gridwalk.plans import loading
    t = Tables(spark, tables_dir)
    return loading.read_through_sessions(t.sessions, t.api_responses)


def session_weather_summary(spark, tables_dir):
    """Per-session weather summary from landed per-minute readings."""
    from gridwalk.plans import loading
    return loading.session_weather_summary(Tables(spark, tables_dir).api_responses)


def pit_backfill(spark, tables_dir, session_keys=None, target: str | None = None):
    """Insert the pit stops of listed sessions' latest landed responses that are not stored
    yet, refresh each listed session in the ledger, and return the stops."""
    from gridwalk.plans import loading
    t, store = Tables(spark, tables_dir), _store(spark, target, "pit")
    sessions = loading.backfilled_sessions(t.api_responses, t.drivers, session_keys)
    return _load_and_log(store, t.ingestion_logs, "pit", loading.pit_backfill(
        t.api_responses, store.with_stored(t.pit, "pit"), t.drivers, session_keys), sessions)


def _store(spark, target: str | None, name: str) -> LoadStore:
    return LoadStore(spark, target or scratch_path(spark, f"load-{name}"))


def _load_and_log(store: LoadStore, ledger: DataFrame, table: str, rows: DataFrame, loaded: DataFrame | None = None,
                  **others: DataFrame) -> DataFrame:
    """Write one load of a table, with the ledger that logs the ``loaded`` sessions (by default
    those of its rows), and return its rows."""
    import datetime as dt

    from gridwalk.plans import loading
    rows = materialize(rows, table)
    loaded = (rows if loaded is None else loaded).select("meeting_key", "session_key", F.lit(table).alias("table_name"))
    ledger = loading.upsert_ledger(store.with_newest(ledger, loading.LEDGER), loaded, dt.datetime.now(dt.timezone.utc))
    return store.write({table: rows, loading.LEDGER: ledger, **others}, by_session=loading.SESSION_TABLES)[table]


def _load_drivers(store: LoadStore, table: str, rows: DataFrame) -> DataFrame:
    """Write one load of a table that is loaded driver by driver, log each driver, and return
    the rows."""
    from gridwalk.plans import loading
    rows = materialize(rows, table)
    log = rows.select("meeting_key", "session_key", "driver_number").distinct().select(
        "*", F.lit(table).alias("table_name"), F.current_timestamp().alias("last_ingested"))
    return store.write({table: rows, loading.DRIVER_LEDGER: log}, by_session=loading.SESSION_TABLES)[table]


def race_interval_load(spark, tables_dir, target: str | None = None):
    """Insert the interval gaps of race drivers that have none stored yet, log each driver
    loaded, and return the gaps."""
    from gridwalk.plans import loading
    t, store = Tables(spark, tables_dir), _store(spark, target, "intervals")
    return _load_drivers(store, "intervals",
                         loading.race_interval_load(t.api_responses, t.sessions, store.read("intervals")))


def interval_gap_summary(spark, tables_dir):
    """Each race driver's gap to the leader: median, worst, and most laps down."""
    from gridwalk.plans import loading, race_summaries
    t = Tables(spark, tables_dir)
    return race_summaries.interval_gap_summary(loading.race_interval_load(t.api_responses, t.sessions))


def race_control_summary(spark, tables_dir):
    """Messages, flags and safety-car periods of each session."""
    from gridwalk.plans import race_summaries
    return race_summaries.race_control_summary(Tables(spark, tables_dir).api_responses)


def stored_tables(spark, tables_dir) -> dict:
    """Stored tables keyed by the endpoint that loads them."""
    t = Tables(spark, tables_dir)
    return {"meetings": t.meetings, "sessions": t.sessions, "drivers": t.drivers,
            "laps": t.laps, "pit": t.pit, "stints": t.stints, "position": t.positions}


def _load_landed(spark, tables_dir, store: LoadStore):
    """Write one load of the landed responses to the store and return its plan."""
    import datetime as dt

    from gridwalk.plans import loading
    t = Tables(spark, tables_dir)
    return loading.load_landed(t.api_responses, stored_tables(spark, tables_dir), t.ingestion_logs, store,
                               dt.datetime.now(dt.timezone.utc))


def incremental_load(spark, tables_dir, target: str | None = None):
    """Load the landed responses: insert unseen records below ``target`` beside the stored
    tables, quarantine rejected ones, write the next ledger version, and report the load.

    A target that has loads continues from them: it tries quarantined records again, and
    inserts nothing twice."""
    return _load_landed(spark, tables_dir, _store(spark, target, "landed")).report


def new_session_features(spark, tables_dir, target: str | None = None):
    """Load the landed responses, append the lap features of sessions that had no laps before to
    the feature table, and return the appended rows."""
    target = target or scratch_path(spark, "new-sessions")
    store, stored = LoadStore(spark, target), stored_tables(spark, tables_dir)
    _load_landed(spark, tables_dir, store)
    added = {name: store.read(ENDPOINT_TABLE[name]) for name in ("laps", "sessions", "position", "pit", "stints")}
    new = (added["laps"].select("session_key").distinct()
           .join(stored["laps"].select("session_key").distinct(), "session_key", "left_anti"))
    # Features depend on rows of their own session only.
    laps, sessions, positions, pits, stints = (
        stored[name].unionByName(rows.select(*stored[name].columns)).join(new, "session_key", "left_semi")
        for name, rows in added.items())
    return write_additions(features.lap_features(laps, sessions, positions, pits, stints),
                           ["session_key", "driver_number", "lap_number"], f"{target}/lap-features")


def weather_load(spark, tables_dir, target: str | None = None):
    """Insert landed weather readings of sessions that the ledger does not list, quarantine
    unusable ones, log the sessions, and return the readings."""
    from gridwalk.plans import landed_loads, loading
    t, store = Tables(spark, tables_dir), _store(spark, target, "weather")
    rows, rejects = landed_loads.weather_load(t.api_responses, store.with_newest(t.ingestion_logs, loading.LEDGER))
    return _load_and_log(store, t.ingestion_logs, "weather", rows, **{loading.QUARANTINE: rejects})


def driver_record_load(spark, responses: DataFrame, endpoint: str, tables_dir, target: str | None = None,
                       races_only: bool = True):
    """Insert the landed ``endpoint`` records of drivers that have none below ``target`` yet, log
    each driver loaded, and return the records."""
    from gridwalk.plans import landed_loads
    t, store = Tables(spark, tables_dir), _store(spark, target, endpoint)
    entered = landed_loads.entered_drivers(t.drivers, t.sessions, races_only)
    return _load_drivers(store, endpoint, landed_loads.pending_driver_records(responses, endpoint, entered,
                                                                              store.read(endpoint)))


def refetched_lap_changes(spark, tables_dir):
    """Laps that differ between the stored table and what was fetched again."""
    from gridwalk.plans import landed_loads
    t = Tables(spark, tables_dir)
    return landed_loads.refetched_lap_changes(t.api_responses, t.laps)


# --- race analysis ------------------------------------------------------------------

def race_report(spark, tables_dir):
    """Every race's classification: grid and final position, laps, best lap, pits and tyres."""
    t = Tables(spark, tables_dir)
    return race_analysis.race_report(t.sessions, t.drivers, t.positions, t.laps, t.pit, t.stints)


def tyre_degradation(spark, tables_dir):
    """Seconds per lap that each tyre compound loses with age at each circuit."""
    t = Tables(spark, tables_dir)
    return race_analysis.tyre_degradation(t.laps, t.stints, t.sessions, t.pit)


def pit_loss_by_circuit(spark, tables_dir):
    """Typical and least time that a race pit stop costs at each circuit."""
    t = Tables(spark, tables_dir)
    return race_analysis.pit_loss_by_circuit(t.laps, t.pit, t.sessions)


def repair_ledger(spark, tables_dir, ledger_out: str | None = None):
    """Reopen the ledger entries whose rows never reached their table: they are returned, and
    the ledger without them is written to the new folder ``ledger_out``."""
    t = Tables(spark, tables_dir)
    stored = {name: getattr(t, name) for name in ("drivers", "laps", "pit", "stints", "positions")}
    reopened = materialize(ledger_repair.unloaded_entries(t.ingestion_logs, t.api_responses, stored), "reopened")
    write_new_version(ledger_repair.without_entries(t.ingestion_logs, reopened), ledger_out or scratch_path(spark, "ledger"))
    return reopened


def race_overtakes(spark, tables_dir):
    """Who passed whom on which lap of every race, and whether a pit stop explains it."""
    t = Tables(spark, tables_dir)
    return race_analysis.race_overtakes(t.sessions, t.laps, t.positions, t.pit)


def telemetry_gaps(spark, tables_dir):
    """The stretches of a minute or more of every race without a driver's telemetry."""
    t = Tables(spark, tables_dir)
    return lap_traces.telemetry_gaps(t.sessions, t.drivers, t.car_data)


def circuit_points(spark, tables_dir, location: str | None = None):
    """Replace the dashboard's circuit map: the outline of each circuit from its fastest
    complete lap. Telemetry stands in for stored car locations: x is the engine speed,
    y the speed, z the gear."""
    t = Tables(spark, tables_dir)
    locations = t.car_data.withColumnsRenamed({"rpm": "x", "speed": "y", "n_gear": "z"})
    return _replaced(spark, "circuit_points", lap_traces.circuit_points(t.laps, locations, t.sessions), location)


def best_lap_delta(spark, tables_dir):
    """Where on the lap each driver gains or loses time against the session's fastest lap."""
    t = Tables(spark, tables_dir)
    return lap_traces.best_lap_delta(t.laps, t.car_data)


def circuit_speed_profile(spark, tables_dir):
    """Speed and braking along the lap at each circuit, from laps at racing pace."""
    t = Tables(spark, tables_dir)
    return race_analysis.circuit_speed_profile(t.laps, t.car_data, t.sessions)


# --- quality checks -----------------------------------------------------------------

def key_violations(spark, tables_dir):
    """Primary-key violations in the stored tables: NULL key parts and keys held by several
    rows."""
    from gridwalk.operators import quality
    return quality.key_violations(Tables(spark, tables_dir))


def orphan_rows(spark, tables_dir):
    """Rows whose foreign key points to no parent row, counted per key."""
    from gridwalk.operators import quality
    return quality.orphan_rows(Tables(spark, tables_dir))


def partition_time_series(spark, tables_dir, out_path: str | None = None):
    """Write telemetry partitioned by UTC day and report the written days."""
    from gridwalk.sources import partitioned
    path = out_path or scratch_path(spark, "car-data-by-day")
    partitioned.write_by_day(Tables(spark, tables_dir).car_data, path)
    return partitioned.day_report(spark.read.parquet(path))


def rebuild_dashboard_tables(spark, tables_dir, location: str | None = None):
    """Recreate the typed dashboard tables (roster, best laps, best-lap speed
    traces) as a new version and report each table's row count."""
    t = Tables(spark, tables_dir)
    tables = dashboards.dashboard_tables(t.sessions, t.drivers, t.laps, t.car_data)
    return dashboards.rebuild_dashboard_tables(
        spark, tables, location=location or scratch_path(spark, "dashboard"))


# --- streams ------------------------------------------------------------------------

def _topic_stream(spark, tables_dir):
    """The stored topic messages read as a stream (one file source)."""
    from gridwalk.streaming import messages
    return stream_table(spark, tables_dir, "topic_messages", messages.RAW_SCHEMA)


def decode_messages(spark, tables_dir):
    """Raw stream messages decoded into typed position and telemetry rows."""
    from gridwalk.streaming import messages
    return messages.decode_messages(Tables(spark, tables_dir).topic_messages)


def telemetry_dedup_stream(spark, tables_dir):
    """Run the per-second telemetry stream to completion into a folder sink
    and return the sink's rows."""
    from gridwalk.streaming import live
    base, stream = scratch_path(spark, "telemetry-dedup"), live.telemetry_per_second(_topic_stream(spark, tables_dir))
    live.run_to_folder(stream, f"{base}/out", f"{base}/checkpoint").awaitTermination()
    return spark.read.schema(stream.schema).parquet(f"{base}/out")


def live_position_speed(spark, tables_dir):
    """Run the position-telemetry stream join to completion into a folder sink, each side
    from the folder of its own topic, and return the sink's rows."""
    from gridwalk.streaming import live, messages
    base = scratch_path(spark, "position-speed")
    messages.write_topic_files(Tables(spark, tables_dir).topic_messages, f"{base}/topics")
    positions, telemetry = (messages.read_topic_files(spark, f"{base}/topics", topic)
                            for topic in (messages.POSITION_TOPIC, messages.CAR_DATA_TOPIC))
    q = live.run_to_folder(live.position_speed(positions, telemetry=telemetry),
                           f"{base}/out", f"{base}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{base}/out")


def live_running_order(spark, tables_dir):
    """Keep every driver's current position per session from the position
    stream; returns the live table after the stream has caught up."""
    from gridwalk.streaming import live
    base = scratch_path(spark, "running-order")
    q = live.run_running_order(_topic_stream(spark, tables_dir), f"{base}/log", f"{base}/checkpoint")
    q.awaitTermination()
    return live.read_running_order(spark, f"{base}/log")


def publish_topics(spark, tables_dir, start=None, end=None, out_path: str | None = None):
    """Replay stored positions and telemetry as topic messages into a folder
    sink and return the written messages; by default the replay covers every
    stored row."""
    import datetime as dt

    from gridwalk.streaming import publish
    t = Tables(spark, tables_dir)
    if start is None or end is None:
        both = (t.positions.select("date").unionByName(t.car_data.select("date"))
                .agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first())
        start = start or both["lo"].replace(microsecond=0) - dt.timedelta(seconds=1)
        end = end or both["hi"] + dt.timedelta(seconds=30)
    msgs = publish.publish_messages(t.positions, t.car_data, start, end)
    path = out_path or scratch_path(spark, "topics")
    publish.write_messages_to_folder(msgs, path)
    return spark.read.parquet(path).select(*msgs.columns)


def landed_stream_load(spark, tables_dir, target: str | None = None):
    """Stream the landed responses into a load store beside the stored tables and report the
    row counts of both together. Restarted on the same target, it goes on where it stopped."""
    from gridwalk.streaming import landed
    target, stored = target or scratch_path(spark, "landed-load"), stored_tables(spark, tables_dir)
    stream = stream_table(spark, tables_dir, "api_responses", Tables(spark, tables_dir).api_responses.schema)
    landed.run_landed_load(stream, f"{target}/tables", f"{target}/checkpoint", stored).awaitTermination()
    return landed.stored_counts(LoadStore(spark, f"{target}/tables"), stored)


def lap_time_network(spark, tables_dir, session_key=None, model_path: str | None = None):
    """Train the feed-forward network on the training set with one race
    session held out, save its weights, and report held-out MSE, MAE, RMSE."""
    from gridwalk.plans import network
    training = materialize(_training(spark, tables_dir), "training-set")
    levels = summaries.tyre_levels(training)
    rows = training.select("*", *summaries.dummy_columns(levels))
    rows = splits.with_holdout_split(rows, session_key)
    inputs = [*models.NEXT_LAP_INPUTS, *[f"tire_{lv}" for lv in levels]]
    model, _ = network.train_network(rows.where(F.col("split") == "train"), inputs, "next_lap_time")
    path = model_path or scratch_path(spark, "lap-time-network")
    network.save_network(spark, model, path)
    loaded = network.load_network(spark, path)
    return network.holdout_metrics(network.score(rows, loaded), "next_lap_time")
