"""Raw stream messages: sources and decoding.

A raw message has ``topic, kafka_partition, kafka_offset, kafka_ts, value``
(value: JSON text). The same decoding serves batch tables of landed messages
and live streams, from Kafka or from a folder of message files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from gridwalk.sources.landed import is_whole_json
from gridwalk.functions.times import parse_instant, truncate_to_second

POSITION_TOPIC = "position_topic"
CAR_DATA_TOPIC = "car_data_topic"
IDS = ["driver_number", "session_key", "meeting_key"]
TELEMETRY = ["rpm", "speed", "n_gear", "throttle", "brake", "drs"]

RAW_SCHEMA = StructType([
    StructField("topic", StringType()), StructField("kafka_partition", IntegerType()),
    StructField("kafka_offset", LongType()), StructField("kafka_ts", TimestampType()),
    StructField("value", StringType()),
])
VALUE_SCHEMA = StructType([
    StructField("driver_number", IntegerType()), StructField("session_key", LongType()),
    StructField("meeting_key", LongType()), StructField("date", StringType()),
    StructField("position", IntegerType()),
    *[StructField(c, IntegerType()) for c in TELEMETRY],
])


def read_kafka(spark: SparkSession, bootstrap_servers: str,
               topics: tuple[str, ...] = (POSITION_TOPIC, CAR_DATA_TOPIC),
               max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to the topics from the earliest offset (needs the Kafka
    connector on the classpath). ``max_offsets_per_trigger`` bounds each
    micro-batch, so catching up on a long backlog proceeds in batches of a
    known size instead of one batch holding the whole backlog."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", "earliest"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    raw = reader.load()
    return raw.select("topic", F.col("partition").alias("kafka_partition"),
                      F.col("offset").alias("kafka_offset"), F.col("timestamp").alias("kafka_ts"),
                      F.col("value").cast("string").alias("value"))


def read_message_files(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                       files_per_batch: int | None = None) -> DataFrame:
    """Stream raw messages from Parquet files landing in ``folder``."""
    reader = spark.readStream.schema(RAW_SCHEMA).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def write_topic_files(messages: DataFrame, folder: str) -> None:
    """Write raw messages to a folder for each topic."""
    messages.select(*RAW_SCHEMA.fieldNames()).write.partitionBy("topic").parquet(folder)


def read_topic_files(spark: SparkSession, folder: str, topic: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the messages of one topic from its own folder, without touching those of others."""
    return read_message_files(spark, f"{folder}/topic={topic}", files_per_batch=files_per_batch).withColumn("topic", F.lit(topic))


def decode(raw: DataFrame) -> DataFrame:
    """Decoded messages: fields by name, date parsed with its offset. A
    malformed value gives NULL in every decoded column; position is NULL on
    the telemetry topic and telemetry columns NULL on the position topic."""
    v = F.from_json(F.when(is_whole_json("value"), F.col("value")), VALUE_SCHEMA)
    is_pos = F.col("topic") == POSITION_TOPIC
    is_car = F.col("topic") == CAR_DATA_TOPIC
    return raw.select(
        "topic", "kafka_partition", "kafka_offset", "kafka_ts",
        *[v[c].alias(c) for c in IDS],
        parse_instant(v["date"]).alias("date"),
        F.when(is_pos, v["position"]).alias("position"),
        *[F.when(is_car, v[c]).alias(c) for c in TELEMETRY])


def decode_messages(raw: DataFrame) -> DataFrame:
    return decode(raw).drop("kafka_ts")


def keyed_events(raw: DataFrame, topic: str) -> DataFrame:
    """Decoded messages of one topic with every id and the date present, and
    the event ``second`` (date truncated to the second)."""
    d = decode(raw).where(F.col("topic") == topic)
    ok = F.col("date").isNotNull()
    for c in IDS:
        ok = ok & F.col(c).isNotNull()
    return d.where(ok).withColumn("second", truncate_to_second("date"))


# --- the same results stated in SQL (DuckDB, stored tables as views) ----------
def _json_int(field: str, sql_type: str = "INTEGER") -> str:
    return (f"CASE WHEN json_type(v, '$.{field}') IN ('BIGINT', 'UBIGINT') "
            f"THEN try_cast(json_extract_string(v, '$.{field}') AS {sql_type}) END")


DECODED_MESSAGES_CTE = f"""
m0 AS (SELECT *, coalesce(json_valid(value), false) AS ok FROM topic_messages),
m AS (SELECT *, CASE WHEN ok THEN value ELSE '{{}}' END AS v FROM m0),
decoded AS (
  SELECT topic, kafka_partition, kafka_offset, kafka_ts,
         {_json_int('driver_number')} AS driver_number,
         {_json_int('session_key', 'BIGINT')} AS session_key,
         {_json_int('meeting_key', 'BIGINT')} AS meeting_key,
         CASE WHEN json_type(v, '$.date') = 'VARCHAR' THEN timezone('UTC',
              try_cast(trim(json_extract_string(v, '$.date')) AS TIMESTAMPTZ)) END AS date,
         CASE WHEN topic = '{POSITION_TOPIC}' THEN {_json_int('position')} END AS position,
         {", ".join(f"CASE WHEN topic = '{CAR_DATA_TOPIC}' THEN {_json_int(c)} END AS {c}"
                    for c in TELEMETRY)}
  FROM m)"""

DECODE_MESSAGES_SQL = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT topic, kafka_partition, kafka_offset, driver_number, session_key, meeting_key, date,
       position, rpm, speed, n_gear, throttle, brake, drs
FROM decoded
"""
