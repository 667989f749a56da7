"""Quality classifier: a factorisation machine over hashed words, structure
statistics and, where asked for, metadata columns."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from gridwalk.llm.factorisation_machine import FactorisationMachine, fit

# A score at or above this keeps a document.
KEEP_FROM = 0.3
# Labelled documents that the model is fitted on, at most; they are chosen by a
# hash of their id. Their features take about 2 KB each on Spark's driver.
MAX_FIT_ROWS = 12_000

_BINS = 16
_STATISTICS = 9
_WORD_BUCKETS = 8192
_METADATA_BUCKETS = 1024
FEATURES = _STATISTICS * _BINS + _WORD_BUCKETS + _METADATA_BUCKETS

_PIECES = re.compile(r"\w+|[^\w\s]+")
_UPPER = re.compile(r"[^\W\d_a-zß-öø-ÿ]+")


def structure_statistics(text: str, pieces: Counter) -> list[float]:
    """Figures between 0 and 1 that describe how the whole text is built."""
    words = text.split()
    lines = [x for x in text.split("\n") if x.strip()]
    n = max(1, len(words))
    chars = max(1, sum(map(len, words)))
    symbols = sum(len(p) * k for p, k in pieces.items() if not (p[0].isalnum() or p[0] == "_"))
    digits = sum(len(p) * k for p, k in pieces.items() if p[0].isdigit())
    return [
        min(1.0, np.log2(1 + len(words)) / 16),
        len(set(words)) / n,
        sum(map(str.__eq__, words, words[1:])) / n,
        sum(map(len, _UPPER.findall(text))) / chars,
        min(1.0, 3 * symbols / chars),
        digits / chars,
        min(1.0, chars / n / 16),
        len(set(lines)) / max(1, len(lines)),
        min(1.0, max(pieces.values(), default=0) / n),
    ]


def document_features(text: str | None, metadata: dict | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of one document: a bin of each structure
    statistic, all words hashed into buckets, and hashed name=value metadata."""
    pieces = Counter(_PIECES.findall(text or ""))
    places = [k * _BINS + min(_BINS - 1, int(x * _BINS))
              for k, x in enumerate(structure_statistics(text or "", pieces))]
    values = [0.5] * len(places)
    if pieces:
        buckets = np.fromiter((zlib.crc32(p.lower().encode("utf-8", "surrogatepass")) % _WORD_BUCKETS for p in pieces),
                              np.int64, len(pieces))
        counts = np.sqrt(np.bincount(buckets, weights=np.fromiter(pieces.values(), float, len(pieces))))
        used = np.flatnonzero(counts)
        places += (used + _STATISTICS * _BINS).tolist()
        values += (counts[used] / np.linalg.norm(counts[used])).tolist()
    names = {_STATISTICS * _BINS + _WORD_BUCKETS + zlib.crc32(f"{k}={v}".encode()) % _METADATA_BUCKETS
             for k, v in (metadata or {}).items()}
    return np.array([*places, *names], np.int32), np.array([*values, *[0.5] * len(names)], np.float32)


def _rows(batch: pa.RecordBatch, metadata: tuple[str, ...]):
    columns = [batch[c].to_pylist() for c in metadata]
    for i, text in enumerate(batch["text"].to_pylist()):
        yield document_features(text, {c: v[i] for c, v in zip(metadata, columns)})


def fit_quality_model(docs: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = (),
                      max_rows: int = MAX_FIT_ROWS) -> FactorisationMachine:
    """Fit the model on documents that ``labels(doc_id, quality)`` marks 0 or 1.

    If there are more labels than ``max_rows``, a share of them chosen by a hash
    of doc_id is used. Null labels are left out. Without usable labels every
    document gets one half.
    """
    labels = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality").distinct()
    known = labels.count()
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, 0.95 * max_rows / max(1, known)))
    if known > max_rows:
        labels = labels.where(share)

    def features(batches):
        for batch in batches:
            places, values = zip(*_rows(batch, metadata)) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array([p.tobytes() for p in places], pa.binary()), pa.array([v.tobytes() for v in values], pa.binary()),
                 batch["quality"].cast(pa.int32())], names=["places", "value_bytes", "quality"])

    # At most max_rows small rows are broadcast, so no text is shuffled.
    rows = (docs.select("doc_id", "text", *metadata).join(F.broadcast(labels), "doc_id")
            .mapInArrow(features, "places binary, value_bytes binary, quality int").collect())
    rows.sort(key=lambda r: (r[0], r[1], r[2]))
    return fit([(np.frombuffer(r[0], np.int32), np.frombuffer(r[1], np.float32)) for r in rows],
               np.array([r[2] for r in rows]), FEATURES)


def score_quality(docs: DataFrame, model: FactorisationMachine, metadata: tuple[str, ...] = ()) -> DataFrame:
    """Add ``score``, the probability (0 to 1) that a document is of good
    quality, from its whole text. Null and empty texts are scored by their
    structure alone. A column of ``docs`` named ``score`` is replaced; all rows
    stay."""
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            scores = [shared.value.probability(*x) for x in _rows(batch, metadata)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             names=[*batch.schema.names, "score"])

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField("score", DoubleType())]))


def is_held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether crc32 of the id as text falls into the fold kept out of training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def keep_good_documents(docs: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """The documents, with their columns and values, that score at least ``keep_from``.
    Null and empty texts are judged by their structure; an empty table stays empty."""
    model = fit_quality_model(docs, labels)
    own = {c: f"_own_{c}" for c in docs.columns if c.lower() == "score"}
    good = score_quality(docs.withColumnsRenamed(own), model).where(F.col("score") >= keep_from)
    return good.drop("score").withColumnsRenamed({v: k for k, v in own.items()}).select(*docs.columns)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document: doc_id, held_out, score, predicted. One fifth of
    the ids is held out from training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    held_out = is_held_out(F.col("doc_id"), 5, 0)
    model = fit_quality_model(docs, labels.where(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))
