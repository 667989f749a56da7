"""Toxicity: find every toxic passage of a text, and how toxic the text is.

Each word has log-odds of occurring in toxic texts. Its share of toxic texts has
a Dirichlet prior whose mean is that of the texts with words of the same
beginning, so rare and unseen forms lean on their stem. A linear scan finds all
maximal scoring passages. Extreme-value theory says how high the best passage of
a clean text of some length gets by chance; what exceeds that is evidence, which
a logistic curve turns into a probability.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from gridwalk.llm.quality_classifier import is_held_out
from gridwalk.llm.scoring_segments import maximal_segments

# A score at or above this marks a text as toxic.
TOXIC_FROM = 0.5
# Labelled documents that the model is fitted on, at most; they are chosen by a
# hash of their id. Their passages' scores go to Spark's driver.
MAX_FIT_ROWS = 40_000
# Words and beginnings are counted in this many buckets: the model's size.
BUCKETS = 1 << 20
# Letters of the beginnings whose texts give the prior of a word, shortest first.
STEMS = (4, 5, 6, 7)
# How many texts the prior counts for.
PRIOR_TEXTS = 20.0
# What each word costs a passage, so that it ends where toxic words end.
WORD_COST = 0.5
# Words added to the length of each text: the chance of a high passage in a text
# of a few words isn't proportional to its length.
EDGE_WORDS = 50
# A passage is reported if clean texts of that length have fewer such passages.
BY_CHANCE = 0.01
_KEPT_WORDS = 400_000

_WORD = re.compile(r"[^\W\d_]+")


def word_buckets(word: str) -> list[int]:
    """Buckets of the word's beginnings and, last, of the whole word."""
    parts = [word[:n] for n in STEMS if len(word) > n] + [word + "$"]
    return [zlib.crc32(p.encode("utf-8", "surrogatepass")) % BUCKETS for p in parts]


@dataclass
class WordOdds:
    """In how many clean and toxic texts the words of each bucket occur."""

    texts: tuple[int, int]
    counts: np.ndarray  # (2, BUCKETS)

    def log_odds(self, word: str, own_label: int | None = None) -> float:
        """Log-odds that a text with this word is toxic, against any text. For a
        text that was counted, ``own_label`` takes it out again."""
        own = [int(own_label == k) for k in (0, 1)]
        clean, toxic = self.texts[0] - own[0], self.texts[1] - own[1]
        base = share = (toxic + 0.5) / (clean + toxic + 1)
        for bucket in word_buckets(word):
            n0, n1 = int(self.counts[0, bucket]) - own[0], int(self.counts[1, bucket]) - own[1]
            share = (n1 + PRIOR_TEXTS * share) / (n0 + n1 + PRIOR_TEXTS)
        return float(np.log(share / (1 - share)) - np.log(base / (1 - base)))


class PassageFinder:
    """Scores words, remembering the latest ones, and finds passages."""

    def __init__(self, odds: WordOdds):
        self.odds, self.known = odds, ({}, {}, {})

    def passages(self, text: str | None, own_label: int | None = None) -> tuple[int, list[tuple[float, int, int]]]:
        """The number of words, and the maximal passages as (score, first word, end)."""
        words = _WORD.findall((text or "").lower())
        known = self.known[2 if own_label is None else own_label]
        if len(known) > _KEPT_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self.odds.log_odds(word, own_label) - WORD_COST
        return len(words), maximal_segments(np.fromiter(map(known.__getitem__, words), float, len(words)))


@dataclass
class Calibration:
    """P(best passage of a clean text of n words >= s) = 1 - exp(-rate n exp(-decay s)),
    and the logistic curve over the evidence beyond it."""

    decay: float
    rate: float
    curve: np.ndarray

    def least_score(self, words: int) -> float:
        """The score from which a passage is significant."""
        return float(np.log(self.rate * (words + EDGE_WORDS) / BY_CHANCE) / self.decay)

    def inputs(self, words: int, scores: list[float]) -> list[float]:
        chance = np.log(self.rate * (words + EDGE_WORDS))
        evidence = sum(max(0.0, self.decay * s - chance) for s in scores)
        return [1.0, float(np.log1p(evidence)), float(np.log(words + EDGE_WORDS))]

    def probability(self, words: int, scores: list[float]) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.curve @ self.inputs(words, scores), -30, 30))))


def fit_extremes(words: np.ndarray, best: np.ndarray) -> tuple[float, float]:
    """Decay and rate of the extreme-value law with the greatest likelihood.

    For a given decay the best rate is known, so one root is left to find; it is
    found by halving, as the slope of the likelihood falls with the decay."""
    low, high = 1e-3, 1e3
    best = best - best.min()
    for _ in range(80):
        decay = (low * high) ** 0.5
        weights = words * np.exp(-decay * best)
        if 1 / decay - best.mean() + (weights @ best) / weights.sum() > 0:
            low = decay
        else:
            high = decay
    return decay, len(best) / float((words * np.exp(-decay * best)).sum())


def calibrate(labels: np.ndarray, words: np.ndarray, scores: list[list[float]]) -> Calibration:
    """Fit the law on the clean texts and the curve on all of them."""
    best = np.array([max(s, default=0.0) for s in scores])
    clean = labels == 0
    decay, rate = fit_extremes(words[clean] + EDGE_WORDS, best[clean])
    law = Calibration(decay, rate * float(np.exp(decay * best[clean].min())), np.zeros(3))
    inputs = np.array([law.inputs(n, s) for n, s in zip(words.tolist(), scores)])
    ridge = np.diag([1e-6, 1e-2, 1e-2])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ law.curve, -30, 30)))
        slope = inputs.T @ (labels - p) - ridge @ law.curve
        law.curve = law.curve + np.linalg.solve((inputs * (p * (1 - p) + 1e-9)[:, None]).T @ inputs + ridge, slope)
    return law


@dataclass
class ToxicityModel:
    odds: WordOdds
    calibration: Calibration


def _count_words(batches):
    """Per bucket, the clean and toxic texts of a task; bucket -1 counts all texts."""
    counts, texts = np.zeros((2, BUCKETS), np.int64), [0, 0]
    for batch in batches:
        for text, label in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            texts[label] += 1
            used = {b for w in set(_WORD.findall((text or "").lower())) for b in word_buckets(w)}
            counts[label, np.fromiter(used, np.int64, len(used))] += 1
    used = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.append(used, -1)), *(pa.array(np.append(counts[k, used], texts[k])) for k in (0, 1))],
        names=["bucket", "clean", "toxic"])


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_FIT_ROWS) -> ToxicityModel:
    """Fit the model on documents that ``labels(doc_id, toxic)`` marks 0 or 1.

    If there are more labels than ``max_rows``, a share of them chosen by a hash
    of doc_id is used. Null labels are left out; an id with both labels counts
    for both. Without labels of both kinds no word has evidence, and every text
    gets the share of toxic labels (one half without any label).
    """
    labels = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int")).distinct()
    known = labels.count()
    if known > max_rows:
        labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(950_000 * max_rows / known))
    # At most max_rows small rows are broadcast, so no text is shuffled.
    marked = docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id").select("text", "toxic")
    table = (marked.mapInArrow(_count_words, "bucket bigint, clean bigint, toxic bigint")
             .groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow())
    buckets, clean, toxic = (table[c].to_numpy() for c in ("bucket", "clean", "toxic"))
    counts = np.zeros((2, BUCKETS), np.int32)
    counts[:, buckets[buckets >= 0]] = np.stack([clean, toxic])[:, buckets >= 0]
    texts = int(clean[buckets < 0].sum()), int(toxic[buckets < 0].sum())
    odds = WordOdds(texts, counts)
    if not all(texts):
        share = np.clip(texts[1] / sum(texts), 1e-3, 1 - 1e-3) if any(texts) else 0.5
        return ToxicityModel(WordOdds(texts, np.zeros_like(counts)),
                             Calibration(1.0, 1.0, np.array([np.log(share / (1 - share)), 0, 0])))
    shared = docs.sparkSession.sparkContext.broadcast(odds)

    def measure(batches):
        finder = PassageFinder(shared.value)
        for batch in batches:
            found = [(k, *finder.passages(t, k)) for t, k in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for k, _, _ in found], pa.int32()), pa.array([n for _, n, _ in found], pa.int64()),
                 pa.array([[s for s, _, _ in p] for _, _, p in found], pa.list_(pa.float64()))],
                names=["toxic", "words", "scores"])

    rows = sorted(marked.mapInArrow(measure, "toxic int, words bigint, scores array<double>").collect())
    return ToxicityModel(odds, calibrate(np.array([r[0] for r in rows]), np.array([r[1] for r in rows]),
                                         [r[2] for r in rows]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The probability that each whole text is toxic, and its toxic passages.

    Returns doc_id, score (0 to 1) and passages: the character offsets ``start``
    and ``end`` in the text and the score of each passage that a clean text of
    this length hardly ever has. One row for each row of ``docs``, other
    columns of which are not read. Null and empty texts have no passages and
    are scored by their length.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    passage = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])

    def score(batches):
        law, finder = shared.value.calibration, PassageFinder(shared.value.odds)
        for batch in batches:
            scores, passages = [], []
            for text in batch["text"].to_pylist():
                n, found = finder.passages(text)
                scores.append(law.probability(n, [s for s, _, _ in found]))
                found = [p for p in found if p[0] > law.least_score(n)]
                # Lower-casing can change a text's length; offsets are those of its words as written.
                places = [m.span() for m in _WORD.finditer(text)] if found else []
                if found and len(places) != n:
                    places = _written_places(text)
                passages.append([(places[a][0], places[b - 1][1], s) for s, a, b in found])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(scores, pa.float64()), pa.array(passages, pa.list_(passage))],
                names=["doc_id", "score", "passages"])

    added = StructType.fromDDL("score double, passages array<struct<start:int,end:int,score:double>>")
    return docs.select("doc_id", "text").mapInArrow(score, StructType([docs.schema["doc_id"], *added.fields]))


def _written_places(text: str) -> list[tuple[int, int]]:
    """Offsets of the lower-cased text's words in the text as written."""
    origin = [i for i, c in enumerate(text) for _ in c.lower()]
    return [(origin[m.start()], origin[m.end() - 1] + 1) for m in _WORD.finditer(text.lower())]


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document: doc_id, held_out, score, predicted and its toxic
    passages. One fifth of the ids is held out from training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    held_out = is_held_out(F.col("doc_id"), 5, 0)
    model = fit_toxicity_model(docs, labels.where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        "passages")
