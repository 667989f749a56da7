"""Token counts as delta-maintained rollups.

Changes to the corpus arrive in numbered batches of signed events. A batch adds
its sums to the totals by source, language and tokenizer version; the corpus is
never counted again. Each batch is committed once, however often it is sent.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

KEYS = ("source", "lang", "tokenizer")
SUMS = ("docs", "tokens")


def count_pieces(text: Column) -> Column:
    """Tokens of the "pieces-1" tokenizer: words, and single symbols between them."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit("[\\p{L}\\p{N}_]+|[^\\p{L}\\p{N}_\\s]")).cast("long")


def count_words(text: Column) -> Column:
    """Tokens of the "words-1" tokenizer: what lies between white space."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit("\\S+")).cast("long")


def batch_deltas(events: DataFrame) -> DataFrame:
    """Sum one batch of events to signed changes by source, language and tokenizer.

    ``events`` has doc_id, source, lang, tokenizer, op, n_tokens and
    previous_tokens. An insert adds the document and its tokens, a delete takes
    them away, and a revise adds the difference to the count known before. Rows
    repeated within a batch count once; null counts are 0, null keys form groups
    of their own, and other ops change nothing.
    """
    n, before = F.coalesce("n_tokens", F.lit(0)), F.coalesce("previous_tokens", F.lit(0))
    rows = events.select("doc_id", *KEYS, "op", "n_tokens", "previous_tokens").distinct()
    return rows.groupBy(*KEYS).agg(
        F.sum(F.when(F.col("op") == "insert", 1).when(F.col("op") == "delete", -1).otherwise(0)).alias("docs"),
        F.sum(F.when(F.col("op") == "insert", n).when(F.col("op") == "delete", -n)
              .when(F.col("op") == "revise", n - before).otherwise(0)).alias("tokens"))


class TokenRollup:
    """Totals kept below one folder that all executors reach.

    Every attempt to commit a batch writes a folder of its own, which counts only
    once Spark has marked it complete. If a batch was attempted several times,
    the complete attempt with the first name counts, so a retry after a lost
    driver, or a batch sent twice, changes nothing. Nothing is deleted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _complete(self) -> dict[str, str]:
        """The folder that counts, for each committed batch."""
        jvm = self.spark.sparkContext._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(f"{self.path}/batch=*/attempt=*/_SUCCESS")
        found = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
        folders = sorted(f.getPath().getParent().toString() for f in found)
        return {f.split("/batch=")[1].split("/")[0]: f for f in reversed(folders)}

    def commit(self, batch: int, events: DataFrame) -> bool:
        """Add a batch of events; False if that batch is already in the totals."""
        if str(batch) in self._complete():
            return False
        batch_deltas(events).write.parquet(f"{self.path}/batch={batch}/attempt={uuid.uuid4().hex}")
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens by source, language and tokenizer; groups that fell
        to zero are left out. Without batches the result is empty."""
        folders = list(self._complete().values())
        if not folders:
            return self.spark.createDataFrame([], "source string, lang string, tokenizer string, docs bigint, tokens bigint")
        return (self.spark.read.parquet(*folders).groupBy(*KEYS)
                .agg(*(F.sum(c).alias(c) for c in SUMS)).where("docs <> 0 or tokens <> 0"))
