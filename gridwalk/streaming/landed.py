"""Continuous load of landed API responses into the stored tables."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from gridwalk.plans.loading import ENDPOINT_KEYS, ENDPOINT_TABLE, SESSION_TABLES, endpoint_records, stored_keys_for
from gridwalk.sources.landed import successful
from gridwalk.sources.load_store import LoadStore


def read_landed_stream(spark: SparkSession, folder: str, schema, file_glob: str = "*.parquet",
                       files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def load_batch(location: str, stored: dict[str, DataFrame]):
    """foreachBatch function: decode each successful response of the batch and
    insert only unseen keys, beside the ``stored`` tables of each endpoint, into the
    load store at ``location`` (existing rows win, records with a NULL key column are
    left out). All tables of a batch become visible together. Re-running a batch
    after a failure finds its keys stored and adds nothing."""
    def run(batch: DataFrame, batch_id: int) -> None:
        ok, store = successful(batch).persist(), LoadStore(batch.sparkSession, location)
        try:
            store.write({table: _unseen(ok, endpoint, store.with_stored(stored.get(endpoint), table))
                         for endpoint, table in ENDPOINT_TABLE.items()}, by_session=SESSION_TABLES)
        finally:
            ok.unpersist()
    return run


def _unseen(responses: DataFrame, endpoint: str, known: DataFrame | None) -> DataFrame:
    """One row for each key of an endpoint's records that ``known`` lacks."""
    keys = ENDPOINT_KEYS[endpoint]
    rows = _first_in_order(endpoint_records(responses, endpoint).dropna(subset=keys), keys).drop(
        "endpoint", "request_query", "fetched_at", "response_id", "ordinal")
    return rows if known is None else rows.join(stored_keys_for(known, rows, keys), keys, "left_anti")


def _first_in_order(recs: DataFrame, keys: list[str]) -> DataFrame:
    from gridwalk.operators.rows import first_by_order
    rest = [c for c in recs.columns if c not in keys]
    order = [F.unix_micros("fetched_at"), F.col("response_id"), F.col("ordinal")]
    return first_by_order(recs, keys, order, columns=rest)


def run_landed_load(stream: DataFrame, location: str, checkpoint: str, stored: dict[str, DataFrame] | None = None,
                    available_now: bool = True) -> StreamingQuery:
    """Load a stream of landed responses into the store at ``location``."""
    writer = (stream.writeStream.foreachBatch(load_batch(location, stored or {}))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stored_counts(store: LoadStore, stored: dict[str, DataFrame]) -> DataFrame:
    """Rows of each table, stored before or loaded since (tables never written are absent)."""
    tables = {table: store.with_stored(stored.get(endpoint), table) for endpoint, table in ENDPOINT_TABLE.items()}
    return functools.reduce(DataFrame.unionByName, [
        rows.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(table).alias("table_name"), "n_rows")
        for table, rows in tables.items() if rows is not None])
