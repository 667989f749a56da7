"""Secret scan: find strings that may be credentials, and remove false positives
with a random forest trained on labelled findings.

The forest sees a candidate's length, how its characters follow each other, how
much of it dictionary words cover, the path it was found at and the words beside
it.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

from gridwalk.llm.language_model import count_words
from gridwalk.session import shared_dir

TREES = 40
DEPTH = 8
# Labelled findings for training, at most; chosen by a hash.
MAX_LABELS = 50_000
# A dictionary word makes up at least this share of all words, so there are at
# most 20,000 of them.
DICTIONARY_SHARE = 1 / 20_000
NEIGHBOURS = 3
HASHED = 24

_CANDIDATE = re.compile(r"[A-Za-z0-9_\-/+.$!@%^&*]{12,}={0,2}")
# After a word that announces a credential, a string of any kind may be one.
_ANNOUNCED = re.compile(r"""(?:passw(?:or)?d|passphrase|pwd|secret|token|credentials?|key)["']?(?:\s*[:=]+\s*|\s+is\s+)["']?([^\s"',;<>]{4,})""", re.I)
_PIECES = re.compile(r"[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+")


class Dictionary:
    """Common words of the corpus, and how likely their letters follow each other."""

    def __init__(self, words: list[str]):
        self.words = {w for w in words if len(w) > 2 and w.isalpha()}
        pairs = Counter(p for w in self.words for p in zip(w, w[1:]))
        firsts = Counter(a for a, _ in pairs.elements())
        self.steps = {p: math.log2((n + 1) / (firsts[p[0]] + 30)) for p, n in pairs.items()}

    def coverage(self, text: str) -> float:
        """Share of the characters that greedily matched words cover."""
        text, at, covered = text.lower(), 0, 0
        while at < len(text):
            length = next((n for n in range(min(16, len(text) - at), 2, -1) if text[at:at + n] in self.words), 0)
            covered += length
            at += length or 1
        return covered / max(1, len(text))

    def transitions(self, text: str) -> float:
        """Mean log2 probability of each character after the one before."""
        text = text.lower()
        return sum(self.steps.get(p, -8.0) for p in zip(text, text[1:])) / max(1, len(text) - 1)


def build_dictionary(docs: DataFrame) -> Dictionary:
    """The dictionary of a corpus ``docs(text)``; empty for an empty corpus."""
    counts = count_words(docs).cache()
    total = counts.agg(F.sum("n")).first()[0] or 0
    rows = counts.where(F.col("n") >= total * DICTIONARY_SHARE).collect()
    counts.unpersist()
    return Dictionary([bytes(r["word"]).decode("utf-8", "replace").strip(".,;:") for r in rows])


def finding_features(candidate: str, before: list[str], after: list[str], path: str, dictionary: Dictionary) -> list[float]:
    n = len(candidate)
    counts = Counter(candidate)
    hashed = [0.0] * HASHED
    for place, words in (("<", before), (">", after), ("/", re.split(r"\W+", path))):
        for word in words:
            hashed[zlib.crc32(f"{place}{word.lower()}".encode("utf-8", "surrogatepass")) % HASHED] += 1
    return [
        float(n), -sum(k / n * math.log2(k / n) for k in counts.values()), dictionary.transitions(candidate),
        dictionary.coverage(candidate), len(_PIECES.findall(candidate)) / n,
        sum(c.isdigit() for c in candidate) / n, sum(c.isupper() for c in candidate) / n,
        sum(not c.isalnum() for c in candidate) / n, float(all(c in "0123456789abcdefABCDEF" for c in candidate)),
        float(any(w[-1:] in "=:" for w in before[-1:])), float(len(path)), *hashed]


def candidate_strings(text: str) -> list[tuple[int, str]]:
    """(start, string) of all that may be a credential, in order: strings of 12
    characters or more with a digit or symbol within, and what follows words such
    as "password:", from four characters on."""
    found = {}
    for m in _ANNOUNCED.finditer(text):
        found[m.start(1)] = m[1].rstrip(".!-*%&$")
    for m in _CANDIDATE.finditer(text):
        candidate = m[0].strip(".!-*%&$")
        if len(candidate) >= 12 and not candidate.isalpha():
            found[m.start() + m[0].index(candidate)] = candidate
    return [(start, candidate) for start, candidate in sorted(found.items()) if candidate]


def find_candidates(docs: DataFrame, dictionary: Dictionary, path: str = "source") -> DataFrame:
    """Every string of the whole texts that may be a credential.

    See ``candidate_strings``. Returns doc_id, start (its character offset),
    candidate and features. Null and empty texts have none; repeated rows each
    give theirs.
    """
    shared = docs.sparkSession.sparkContext.broadcast(dictionary)

    def find(batches):
        for batch in batches:
            out = {"doc_id": [], "start": [], "candidate": [], "features": []}
            for doc_id, text, where in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "path"))):
                text = text or ""
                for start, candidate in candidate_strings(text):
                    end = start + len(candidate)
                    before = text[max(0, start - 100):start].replace('"', " ").split()[-NEIGHBOURS:]
                    after = text[end:end + 100].replace('"', " ").split()[:NEIGHBOURS]
                    out["doc_id"].append(doc_id)
                    out["start"].append(start)
                    out["candidate"].append(candidate)
                    out["features"].append(finding_features(candidate, before, after, where or "", shared.value))
            yield pa.RecordBatch.from_arrays(
                [pa.array(out["doc_id"], batch["doc_id"].type), pa.array(out["start"], pa.int64()),
                 pa.array(out["candidate"], pa.string()), pa.array(out["features"], pa.list_(pa.float64()))],
                names=list(out))

    added = StructType.fromDDL("start bigint, candidate string, features array<double>")
    return docs.select("doc_id", "text", F.col(path).cast("string").alias("path")).mapInArrow(
        find, StructType([docs.schema["doc_id"], *added.fields]))


def fit_findings_model(findings: DataFrame, labels: DataFrame) -> RandomForestClassificationModel | float:
    """Train the forest on ``labels(doc_id, candidate, is_secret)``, joined to their findings.

    Without findings of both kinds there is nothing to tell apart: returns the share
    of secrets instead, or one half without any."""
    labels = labels.where("is_secret in (0, 1)").select("doc_id", "candidate", "is_secret").distinct()
    n = labels.count()
    if n > MAX_LABELS:
        labels = labels.where(F.pmod(F.xxhash64("doc_id", "candidate"), F.lit(1_000_000)) < int(950_000 * MAX_LABELS / n))
    rows = findings.join(F.broadcast(labels), ["doc_id", "candidate"]).select(
        array_to_vector("features").alias("features"), F.col("is_secret").cast("double").alias("label"))
    # The forest reads its rows several times; the documents are scanned for them once.
    shared_dir(findings.sparkSession)
    rows = rows.checkpoint()
    share = rows.agg(F.avg("label")).first()[0]
    if share in (None, 0, 1):
        return 0.5 if share is None else share
    return RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=11).fit(rows)


def scan_secrets(docs: DataFrame, labels: DataFrame, path: str = "source") -> DataFrame:
    """Every candidate in the documents with the probability that it is a secret:
    doc_id, start, candidate, probability, is_secret (from one half). Labels of one
    kind only, or none, give all candidates the same; see ``fit_findings_model``."""
    findings = find_candidates(docs, build_dictionary(docs), path)
    model = fit_findings_model(findings, labels)
    if isinstance(model, float):
        return findings.select("doc_id", "start", "candidate", F.lit(model).alias("probability"),
                               F.lit(int(model >= 0.5)).alias("is_secret"))
    scored = model.transform(findings.withColumn("features", array_to_vector("features")))
    return scored.select("doc_id", "start", "candidate", vector_to_array("probability")[1].alias("probability"),
                         F.col("prediction").cast("int").alias("is_secret"))
