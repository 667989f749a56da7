"""Session settings and the shared folder used to cut lineage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC wall clock for rendering instants, adaptive
# execution for runtime re-planning (partition coalescing, skew splitting and
# broadcast conversion of small join sides from measured sizes).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Let a join on (session, driver, lap) use inputs already hash-partitioned
    # on (session, driver) instead of shuffling them again.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Stream state (per-second dedup, join buffers, running order) lives in
    # RocksDB on local disk with checkpointed changes, not on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def cluster_conf(total_cores: int, partitions_per_core: int = 3,
                 broadcast_limit: str = "64m") -> dict:
    """Settings for a large cluster, to pass as ``build_session(conf=...)``.

    Shuffles start with a few partitions per core and adaptive execution
    merges them toward 256 MB each, so a stage neither spills from oversized
    partitions nor drowns in tiny tasks; file scans split at 256 MB; a join
    side is broadcast only when its measured size is under
    ``broadcast_limit`` (per-driver dimensions such as best laps qualify,
    telemetry never does); a partition over five times the median is split
    by the skew-join handling."""
    return {
        "spark.sql.shuffle.partitions": str(max(8, total_cores * partitions_per_core)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
        "spark.sql.adaptive.autoBroadcastJoinThreshold": broadcast_limit,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    }


def build_session(master: str | None = None, app_name: str = "gridwalk",
                  conf: dict | None = None) -> SparkSession:
    """Return a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``. When it is unset and Spark runs
    in local mode (one machine, so a local folder is visible to every
    executor) a fresh temporary folder is set; on a cluster an unset folder is
    an error rather than a machine-local fallback.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        import tempfile
        path = tempfile.mkdtemp(prefix="gridwalk-")
        spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` to a new Parquet table in the shared folder, with the writer's
    ``options``, and read it back.

    Used where several jobs reuse one result (the training set feeds every
    model fit): the written table cuts the lineage, survives executor loss and
    is read with column pruning by each consumer.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.options(**options).mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
