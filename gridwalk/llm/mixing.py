"""Mixing sources to target weights by iterative proportional fitting (raking).

Token totals per cell of source, language and topic are raked until the sampled
tokens meet a target share for every source, language and topic at once. Each
document is then kept with its cell's probability.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from gridwalk.session import materialize, shared_dir

MARGINS = ("source", "lang", "topic")
TOPICS = 8
# Places that words are hashed to, and the length of a text's vector over them.
PLACES = 512
UNIT = 1 << 20
# Up to so many cells are raked in memory, more as a Spark table.
LOCAL_CELLS = 200_000
# Without explicit targets a value's share is raised to this power: large
# sources and languages give way to small ones.
TEMPER = 0.7
# Share of all tokens to sample.
KEEP_TOKENS = 0.8
NONE = "(none)"


@dataclass
class TopicModel:
    """Centres of texts as vectors of hashed words; rare words weigh more."""
    weights: np.ndarray  # for each place that words are hashed to
    centres: np.ndarray  # one row of length 1 for each topic

    def topics(self, counts: np.ndarray) -> np.ndarray:
        """The topic with the centre nearest in angle; -1 without words. Centres as near but for
        rounding tie, and the first is taken, whatever texts are looked at together."""
        if not len(self.centres):
            return np.full(len(counts), -1)
        near = counts * self.weights @ self.centres.T
        return np.where(counts.any(axis=1), (near >= (1 - 1e-9) * near.max(axis=1, keepdims=True)).argmax(axis=1), -1)


def word_places(words: list[str]) -> np.ndarray:
    """How many of the words, in lower case, are hashed to each place."""
    coded = " ".join(words).lower().encode("utf-8", "surrogatepass").split(b" ") if words else []
    return np.bincount(np.fromiter(map(zlib.crc32, coded), np.int64, len(coded)) % PLACES, minlength=PLACES)


def _row_batch(rows: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], names=["places"])


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The rows as floating-point numbers, which hold these whole numbers and their sums exactly."""
    rows = batch["places"].cast(pa.binary(4 * PLACES))
    return np.frombuffer(rows.buffers()[1], np.int32, len(rows) * PLACES, 4 * PLACES * rows.offset).reshape(-1, PLACES).astype(float)


def _summed(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part``, whole numbers, over all rows. Each task returns one sum."""
    def total(batches):
        parts = [part(_matrix(batch)).astype(np.int64) for batch in batches if batch.num_rows]
        yield _row_batch([sum(parts).tobytes()] if parts else [])

    return sum(np.frombuffer(r["places"], np.int64) for r in rows.mapInArrow(total, "places binary").toLocalIterator())


def _first_by(rows: DataFrame, score: Callable[[np.ndarray], np.ndarray]) -> tuple[float, np.ndarray]:
    """The highest score and its row. Each task returns its best row."""
    def best(batches):
        found = []
        for batch in batches:
            if batch.num_rows:
                matrix = _matrix(batch)
                scores = score(matrix)
                found.append((float(scores.max()), matrix[scores.argmax()].astype(np.int32).tobytes()))
        top = [max(found)] if found else []
        yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in top], pa.float64()), pa.array([x[1] for x in top], pa.binary())],
                                         names=["score", "places"])

    value, row = max((r["score"], bytes(r["places"])) for r in rows.mapInArrow(best, "score double, places binary").collect())
    return value, np.frombuffer(row, np.int32)


def _unit(row: np.ndarray) -> np.ndarray:
    return row / np.linalg.norm(row)


def word_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with ``places``, how many words are hashed to each place, instead of the text.
    They are written once, so that texts are read once for all that is learnt from them."""
    schema = docs.drop("text").schema
    kept = schema.names

    def places(batches):
        for batch in batches:
            counts = [word_places((text or "").split()).astype(np.int32).tobytes() for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(counts, pa.binary())],
                                             names=[*kept, "places"])

    return materialize(docs.mapInArrow(places, StructType([*schema.fields, StructField("places", BinaryType())])), "word-counts")


def fit_topics(docs: DataFrame, topics: int = TOPICS, rounds: int = 50) -> TopicModel:
    """Topics of ``docs(text)``, learnt from all texts."""
    return fit_counts(word_counts(docs.select("text")), topics, rounds)


def fit_counts(counts: DataFrame, topics: int = TOPICS, rounds: int = 50) -> TopicModel:
    """Topics of texts of which ``word_counts`` are given: spherical k-means over all of them.
    Texts with the same words count once. Each first centre is the text furthest from those
    before it.

    The counts stay with the tasks; a round only brings their sums together. Vectors are kept
    as whole numbers, so that sums don't depend on their order.
    """
    wordless = F.lit(bytes(4 * PLACES))
    counted = materialize(counts.select("places").where(F.col("places") != wordless).distinct(), "distinct-counts")
    found = _summed(counted, lambda m: np.append((m > 0).sum(axis=0), len(m)))
    if not np.any(found):
        return TopicModel(np.ones(PLACES), np.zeros((0, PLACES)))
    weights = np.log((1 + found[-1]) / (1 + found[:-1])) + 0.01

    def weigh(batches):
        for batch in batches:
            rows = _matrix(batch) * weights
            rows *= UNIT / np.linalg.norm(rows, axis=1, keepdims=True)
            yield _row_batch([row.tobytes() for row in np.rint(rows).astype(np.int32)])

    rows = materialize(counted.mapInArrow(weigh, "places binary"), "word-weights")
    middle = _unit(_summed(rows, lambda m: m.sum(axis=0)))
    centres = _unit(_first_by(rows, lambda m: m @ middle)[1])[None]
    while len(centres) < topics:
        nearness, row = _first_by(rows, lambda m: -(m @ centres.T).max(axis=1))
        if -nearness > (1 - 1e-4) * UNIT:
            break
        centres = np.vstack([centres, _unit(row)])

    def by_topic(m):
        nearest = (m @ centres.T).argmax(axis=1)
        return ((nearest == np.arange(len(centres))[:, None]).astype(float) @ m).ravel()

    before = None
    for _ in range(rounds):
        sums = _summed(rows, by_topic)
        if before is not None and (sums == before).all():
            break
        before = sums
        centres = np.array([_unit(new) if new.any() else old for new, old in zip(sums.reshape(-1, PLACES), centres)])
    return TopicModel(weights, centres)


def _topic_names(found: np.ndarray) -> pa.Array:
    return pa.array(["none" if k < 0 else f"topic{k}" for k in found.tolist()], pa.string())


def with_topic_and_tokens(docs: DataFrame, model: TopicModel | None = None) -> DataFrame:
    """Add n_tokens, the words of the whole text, and, with a ``model``, the topic."""
    topics = model is not None
    model = docs.sparkSession.sparkContext.broadcast(model) if topics else None
    kept = docs.drop("n_tokens")

    def describe(batches):
        for batch in batches:
            sizes, found = [], []
            for start in range(0, batch.num_rows, 256):
                words = [(text or "").split() for text in batch["text"].slice(start, 256).to_pylist()]
                sizes += map(len, words)
                if topics:
                    found.append(model.value.topics(np.array([word_places(w) for w in words])))
            columns, names = [*batch.columns, pa.array(sizes, pa.int64())], [*batch.schema.names, "n_tokens"]
            if topics:
                columns.append(_topic_names(np.concatenate([np.zeros(0, int), *found])))
                names.append("topic")
            yield pa.RecordBatch.from_arrays(columns, names=names)

    added = [StructField("n_tokens", LongType())] + [StructField("topic", StringType())] * topics
    return kept.mapInArrow(describe, StructType([*kept.schema.fields, *added]))


def counts_with_topic(counts: DataFrame, model: TopicModel) -> DataFrame:
    """What ``with_topic_and_tokens`` adds, from ``word_counts`` instead of texts."""
    shared = counts.sparkSession.sparkContext.broadcast(model)
    schema = counts.drop("places").schema
    kept = schema.names

    def describe(batches):
        for batch in (b for b in batches if b.num_rows):
            matrix = _matrix(batch)
            added = [pa.array(matrix.sum(axis=1).astype(np.int64)), _topic_names(shared.value.topics(matrix))]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *added], names=[*kept, "n_tokens", "topic"])

    return counts.mapInArrow(describe, StructType(
        [*schema.fields, StructField("n_tokens", LongType()), StructField("topic", StringType())]))


def rake(tokens: np.ndarray, groups: list[np.ndarray], targets: list[np.ndarray], total: float,
         rounds: int = 500) -> np.ndarray:
    """The sampling probability of each cell.

    ``groups`` has each cell's group number in each margin, ``targets`` the share
    each group shall have of the ``total`` sampled tokens. No probability goes
    above 1, so a target beyond what a group holds is met as far as possible.
    """
    share = np.full(len(tokens), total / max(1.0, tokens.sum()))
    for _ in range(rounds):
        before = share
        for group, target in zip(groups, targets):
            now = np.bincount(group, share * tokens, minlength=len(target))
            share = np.minimum(1.0, share * (target * total / np.maximum(now, 1e-9))[group])
        if np.abs(share - before).max(initial=0) < 1e-7:
            break
    return share


def rake_table(cells: DataFrame, start: float, rounds: int = 500) -> DataFrame:
    """What ``rake`` does, for any number of cells: ``cells`` has the margins, tokens and,
    as goal_<margin>, the tokens wanted for each value. Adds ``probability``."""
    cells = cells.withColumn("probability", F.lit(start))
    for _ in range(rounds):
        cells = cells.withColumn("before", F.col("probability"))
        for margin in MARGINS:
            now = cells.groupBy(margin).agg(F.greatest(F.sum(F.col("probability") * F.col("tokens")), F.lit(1e-9)).alias("now"))
            cells = cells.join(now, margin).withColumn("probability", F.least(
                F.lit(1.0), F.col("probability") * F.col(f"goal_{margin}") / F.col("now"))).drop("now")
        cells = cells.checkpoint()
        change = cells.agg(F.max(F.abs(F.col("probability") - F.col("before")))).first()[0]
        cells = cells.drop("before")
        if (change or 0) < 1e-7:
            break
    return cells


def target_shares(cells: DataFrame, margin: str, named: dict[str, float] | None) -> DataFrame:
    """The share of the sampled tokens that each value of a margin shall have: (margin, share)."""
    values = cells.groupBy(margin).agg(F.sum("tokens").cast("double").alias("now"))
    everything = F.greatest(F.sum("now"), F.lit(1.0))
    if named is None:
        values = values.crossJoin(values.agg(everything.alias("all"))).withColumn("share", (F.col("now") / F.col("all")) ** TEMPER)
    else:
        wanted = F.lit(None).cast("double")
        for value, share in named.items():
            wanted = F.when(F.col(margin) == value, F.lit(float(share))).otherwise(wanted)
        values = values.withColumn("wanted", wanted)
        rest = values.agg(F.greatest(F.lit(0.0), 1 - F.coalesce(F.sum("wanted"), F.lit(0.0))).alias("left"),
                          F.greatest(F.coalesce(F.sum(F.when(F.col("wanted").isNull(), F.col("now"))), F.lit(0.0)), F.lit(1e-12)).alias("unnamed"))
        values = values.crossJoin(rest).withColumn(
            "share", F.coalesce("wanted", F.col("now") * F.col("left") / F.col("unnamed")))
    whole = values.agg(F.greatest(F.sum("share"), F.lit(1e-12)).alias("whole"))
    return values.crossJoin(whole).select(margin, (F.col("share") / F.col("whole")).alias("share"))


def sampling_probabilities(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None,
                           keep_tokens: float = KEEP_TOKENS) -> DataFrame:
    """Add topic (unless there is one), n_tokens and ``probability``, with which a document
    is sampled. Columns named n_tokens and probability are replaced.

    ``targets`` maps a margin ("source", "lang" or "topic") to wanted shares by
    value; values not named share the rest in proportion. A margin without
    targets is tempered. Null sources and languages form a group of their own.
    Documents without words get the probability of their cell; an empty table
    gives an empty one.
    """
    shared_dir(docs.sparkSession)
    if "topic" in docs.columns:
        described = weighed = with_topic_and_tokens(docs)
    else:
        counts = word_counts(docs.select("source", "lang", "text"))
        model = fit_counts(counts)
        described, weighed = with_topic_and_tokens(docs, model), counts_with_topic(counts, model)
    keys = {m: F.coalesce(F.col(m).cast("string"), F.lit(NONE)) for m in MARGINS}
    cells = weighed.groupBy(*(key.alias(m) for m, key in keys.items())).agg(F.sum("n_tokens").alias("tokens")).checkpoint()
    count, total = cells.agg(F.count(F.lit(1)), F.coalesce(F.sum("tokens"), F.lit(0))).first()
    shares = {m: target_shares(cells, m, (targets or {}).get(m)) for m in MARGINS}
    if count <= LOCAL_CELLS:
        table = cells.toPandas().sort_values(list(MARGINS), ignore_index=True)
        groups, wanted = [], []
        for margin in MARGINS:
            group, values = pd.factorize(table[margin], sort=True)
            share = dict(map(tuple, shares[margin].collect()))
            groups.append(group)
            wanted.append(np.array([share[v] for v in values], float))
        table["probability"] = rake(table["tokens"].to_numpy(float), groups, wanted, keep_tokens * total)
        chances = F.broadcast(docs.sparkSession.createDataFrame(
            table[[*MARGINS, "probability"]], ", ".join(f"{m} string" for m in MARGINS) + ", probability double"))
    else:
        for margin, share in shares.items():
            cells = cells.join(share.select(margin, (F.col("share") * keep_tokens * total).alias(f"goal_{margin}")), margin)
        chances = rake_table(cells.checkpoint(), keep_tokens * total / max(1, total))
    chances = chances.select(*(F.col(m).alias(f"_{m}") for m in MARGINS), "probability")
    return described.drop("probability").withColumns({f"_{m}": key for m, key in keys.items()}).join(
        chances, [f"_{m}" for m in MARGINS]).drop(*(f"_{m}" for m in MARGINS))


def is_sampled(seed: int = 0):
    """Whether a document falls into the sample: a hash of its id and text, spread
    over 0 to 1, is below its probability. Equal rows share one fate."""
    return F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 30)) / (1 << 30) < F.col("probability")


def sample_mixture(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None,
                   keep_tokens: float = KEEP_TOKENS) -> DataFrame:
    """The sampled documents, with their own columns and values; columns named n_tokens and
    probability play no part. Nulls and empty tables: see ``sampling_probabilities``."""
    own = {c: f"_own_{c}" for c in docs.columns if c.lower() in ("n_tokens", "probability")}
    sampled = sampling_probabilities(docs.withColumnsRenamed(own), targets, keep_tokens).where(is_sampled())
    return sampled.drop("n_tokens", "probability").withColumnsRenamed({v: k for k, v in own.items()}).select(*docs.columns)


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampling decision for all documents: doc_id, source, lang, topic, n_tokens,
    probability, sampled."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "lang", "text")
    return sampling_probabilities(docs).select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability", is_sampled().alias("sampled"))
