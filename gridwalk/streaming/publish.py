"""Replaying stored rows as topic messages in fixed time slices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from gridwalk.functions.times import utc_text
from gridwalk.streaming.messages import CAR_DATA_TOPIC, IDS, POSITION_TOPIC

MESSAGE_DATE_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _utc(instant) -> dt.datetime:
    if isinstance(instant, str):
        instant = dt.datetime.fromisoformat(instant)
    return instant if instant.tzinfo else instant.replace(tzinfo=dt.timezone.utc)


def sliced_messages(df: DataFrame, topic: str, start, end, slice_seconds: int = 30) -> DataFrame:
    """Rows with ``date`` in ``(t - w, t]`` for ``t = start + w, start + 2w, ...
    <= end``, as JSON messages with their slice end. A row exactly on a
    boundary belongs to the earlier slice only. NULL fields are kept in the
    JSON and the date is written as UTC text with its offset."""
    start, end = _utc(start), _utc(end)
    width = slice_seconds * 1_000_000
    start_us = F.unix_micros(F.lit(start))
    n_slices = int((end - start).total_seconds() // slice_seconds)
    diff = F.unix_micros("date") - start_us
    k = F.floor((diff + width - 1) / width).cast("long")
    kept = df.where((diff > 0) & (k <= n_slices))
    fields = [F.col(c) if c != "date" else
              F.concat(utc_text("date", MESSAGE_DATE_FORMAT), F.lit("+00:00")).alias("date")
              for c in df.columns]
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return kept.select(F.lit(topic).alias("topic"),
                       F.timestamp_micros(start_us + k * width).alias("slice_end"),
                       *IDS, "date", value.alias("value"))


def publish_messages(positions: DataFrame, car_data: DataFrame, start, end,
                     slice_seconds: int = 30) -> DataFrame:
    return (sliced_messages(positions, POSITION_TOPIC, start, end, slice_seconds)
            .unionByName(sliced_messages(car_data, CAR_DATA_TOPIC, start, end, slice_seconds)))


def write_messages_to_folder(messages: DataFrame, path: str) -> None:
    """Folder sink: one sub-folder per topic; each slice's messages are kept
    together and ordered by date within the slice."""
    (messages.repartition("topic", "slice_end")
     .sortWithinPartitions("topic", "slice_end", "date")
     .write.mode("errorifexists").partitionBy("topic").parquet(path))


def write_messages_to_kafka(messages: DataFrame, bootstrap_servers: str) -> None:
    """Kafka sink (needs the Kafka connector): unkeyed JSON messages, each to
    the topic named in its row."""
    (messages.repartition("topic", "slice_end").sortWithinPartitions("topic", "slice_end", "date")
     .select("topic", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).save())
