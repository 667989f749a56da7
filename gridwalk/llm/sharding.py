"""Sharding by jump consistent hashing, in native column functions.

A key's shard comes from the key and the number of shards alone. There is no
ring table, and when a shard is appended a key either stays or moves to the new
shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

SHARDS = 40
# Rows of a shard are numbered in this many parts side by side, so that no task
# has to hold a whole shard.
SLOT_PARTS = 256
# Bytes that a stored document takes besides its text.
ROW_BYTES = 16


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (0 to shards - 1) of a key, by jump consistent hashing.

    Starting from shard 0, the key draws how far it jumps next: from shard b the
    next one is floor((b + 1) / r) for a random r in (0, 1]. The last jump that
    stays below ``shards`` wins. The draws come from a hash of the key and the
    number of the jump, so they don't depend on ``shards``. Null keys share one
    shard.
    """
    def jump(state: Column, turn: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, turn), 33) + 1) / F.lit(float(1 << 31))
        reached = F.floor((state["next"] + 1) / draw)
        return F.when(state["next"] >= shards, state).otherwise(
            F.struct(state["next"].alias("shard"), F.least(reached, F.lit(shards)).cast("bigint").alias("next")))

    start = F.struct(F.lit(0).cast("bigint").alias("shard"), F.lit(0).cast("bigint").alias("next"))
    # Every jump goes up, so there are at most as many as shards.
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump, lambda s: s["shard"].cast("int"))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's place in its shard, to all documents.

    Slots count from 0 without gaps, in the order of a hash of doc_id and then
    doc_id. Rows with equal doc_ids, and those with none, are neighbours in one
    shard. Columns of ``docs`` named shard or slot are replaced; an empty table
    gives an empty one.
    """
    docs = docs.drop("shard", "slot")
    part = F.pmod(F.xxhash64("doc_id", F.lit("slot")), F.lit(SLOT_PARTS))
    counts = docs.groupBy(jump_shard(F.col("doc_id"), shards).alias("shard"), part.alias("_part")).count()
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # At most shards * SLOT_PARTS rows.
    offsets = F.broadcast(counts.select("shard", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset")))
    in_part = Window.partitionBy("shard", "_part").orderBy("doc_id")
    return (docs.withColumns({"shard": jump_shard(F.col("doc_id"), shards), "_part": part})
            .withColumn("_place", F.row_number().over(in_part))
            .join(offsets, ["shard", "_part"])
            .select(*docs.columns, "shard", (F.col("_offset") + F.col("_place") - 1).cast("long").alias("slot")))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write the documents as one Parquet folder per shard below a new ``path``."""
    shard_documents(docs, shards).write.mode("errorifexists").partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place all documents: doc_id, size, text_crc32, law, shard, slot, and
    grown_shard, the shard if there were one more."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    return shard_documents(rows).withColumn("grown_shard", jump_shard(F.col("doc_id"), SHARDS + 1))
