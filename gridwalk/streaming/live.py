"""Live joins and tables over the position and telemetry streams.

Watermarks are placed on the event second, the column that deduplication and
the join use as a key, so state for a second is dropped once the watermark
(latest event second seen minus the delay) passes it, and late events are
discarded instead of reopening expired state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from gridwalk.streaming.messages import (CAR_DATA_TOPIC, DECODED_MESSAGES_CTE, IDS, POSITION_TOPIC,
                                         keyed_events)

WATERMARK = "1 minute"


def telemetry_per_second(raw: DataFrame, delay: str = WATERMARK) -> DataFrame:
    """One telemetry message per (driver, session, meeting, second)."""
    car = keyed_events(raw, CAR_DATA_TOPIC).withWatermark("second", delay)
    return (car.dropDuplicates([*IDS, "second"])
            .select(*IDS, "second", "date", "speed", "rpm", "n_gear", "throttle", "brake", "drs"))


def position_changes(raw: DataFrame, delay: str = WATERMARK) -> DataFrame:
    """Distinct position messages (re-sent messages counted once)."""
    pos = keyed_events(raw, POSITION_TOPIC).withWatermark("second", delay)
    return (pos.dropDuplicates([*IDS, "date", "position", "second"])
            .select(*IDS, "second", F.col("date").alias("position_time"), "position"))


def position_speed(raw: DataFrame, delay: str = WATERMARK, telemetry: DataFrame | None = None) -> DataFrame:
    """Each position change joined with the car's kept telemetry message of
    the same driver, session, meeting and second (stateful inner join; both
    sides' state expires with the watermark on the shared second).

    ``raw`` holds both topics, or only positions if ``telemetry`` has a source
    of its own: then neither side reads and decodes the other's messages."""
    pos = position_changes(raw, delay).alias("p")
    car = telemetry_per_second(raw if telemetry is None else telemetry, delay).select(*IDS, "second", "speed").alias("c")
    cond = [F.col(f"p.{c}") == F.col(f"c.{c}") for c in [*IDS, "second"]]
    joined = pos.join(car, cond, "inner")
    return joined.select(*[F.col(f"p.{c}").alias(c) for c in IDS], "p.position_time",
                         "p.position", "c.speed")


def run_to_folder(stream: DataFrame, path: str, checkpoint: str,
                  available_now: bool = True, output_mode: str = "append") -> StreamingQuery:
    """Run a stream into a Parquet folder sink. The file sink commits each
    micro-batch through its own log next to the data, so a retried batch or a
    restart from the checkpoint never exposes duplicate rows to readers."""
    writer = (stream.writeStream.format("parquet").outputMode(output_mode)
              .option("path", path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# --- live running order -------------------------------------------------------------

def latest_position_updates(raw: DataFrame) -> DataFrame:
    """Running latest position per (session, driver) as a streaming
    aggregate: greatest date, ties to the smaller position. A late message
    cannot replace a later date because the aggregate keeps the maximum."""
    pos = keyed_events(raw, POSITION_TOPIC).where(F.col("position").isNotNull())
    best = F.max(F.struct(F.col("date"), (-F.col("position")).alias("neg_position"),
                          F.col("meeting_key")))
    return (pos.groupBy("session_key", "driver_number").agg(best.alias("b"))
            .select("session_key", "driver_number", F.col("b.meeting_key").alias("meeting_key"),
                    (-F.col("b.neg_position")).alias("position"), F.col("b.date").alias("last_change")))


def write_update_log(path: str):
    """foreachBatch sink: append each micro-batch's changed rows with their
    batch id. A retried batch appends the same states again, which cannot
    change the table read by :func:`read_running_order` (it keeps the newest
    state per driver), so retries need no deletes."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(path)
    return write


def read_running_order(spark: SparkSession, log_path: str) -> DataFrame:
    """The live table: the newest row per (session, driver) across the update
    log (later batches carry later or equal states)."""
    log = spark.read.parquet(log_path)
    best = F.max(F.struct("last_change", (-F.col("position")).alias("neg_position"),
                          "meeting_key", "batch_id"))
    return (log.groupBy("session_key", "driver_number").agg(best.alias("b"))
            .select("session_key", "driver_number", F.col("b.meeting_key").alias("meeting_key"),
                    (-F.col("b.neg_position")).alias("position"),
                    F.col("b.last_change").alias("last_change")))


def run_running_order(raw: DataFrame, log_path: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Keep the update log at ``log_path`` up to date. It begins empty, so that the live table
    can be read before the first message."""
    updates = latest_position_updates(raw)
    empty = raw.sparkSession.createDataFrame([], updates.schema).withColumn("batch_id", F.lit(0))
    empty.write.mode("ignore").parquet(log_path)
    writer = (updates.writeStream.outputMode("update")
              .foreachBatch(write_update_log(log_path))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# --- the same results stated in SQL (DuckDB, stored tables as views) ----------
LIVE_RUNNING_ORDER_SQL = f"""
WITH {DECODED_MESSAGES_CTE},
p AS (SELECT * FROM decoded
      WHERE topic = '{POSITION_TOPIC}' AND driver_number IS NOT NULL AND session_key IS NOT NULL
        AND meeting_key IS NOT NULL AND date IS NOT NULL AND position IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY session_key, driver_number
                                   ORDER BY date DESC, position ASC, meeting_key DESC) AS rn
      FROM p)
SELECT session_key, driver_number, meeting_key, position, date AS last_change FROM r WHERE rn = 1
"""
