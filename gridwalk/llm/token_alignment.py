"""Alignment of two tokenizers over a corpus: which tokens of one cover the
same bytes as which tokens of the other, and how often.

Every text is encoded once, into groups of tokens between the places where both
tokenizers end a token. Most groups hold one token of each side with the same
bytes. An array made beforehand names that counterpart for each id, so these are
counted in one vector as long as the vocabulary; only the other pairs are
shuffled.
"""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from gridwalk.llm.vocabularies import Vocabularies, load_vocabularies
from gridwalk.session import materialize

FIRST_FILE = "byte_bpe_50k.json"
SECOND_FILE = "piece_bpe_32k.model"
# Bytes of text, about, that a task aligns at a time.
_BLOCK_BYTES = 1_000_000
# Links, about, of the texts that get their pairs' counts together.
_CHUNK_LINKS = 4_000_000
# A pair of ids is written as first * PAIR + second.
PAIR = 1 << 32


def token_links(first_ends: np.ndarray, second_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of overlapping tokens, from the byte offsets where tokens end.

    Between two neighbouring ends of either side lies one stretch that one token
    of each side covers, and two tokens share one stretch at most. Returns the
    place of the first and of the second token of each pair, and whether both
    end there, which closes a group."""
    marks = np.zeros(int(first_ends[-1]) + 1 if len(first_ends) else 0, np.uint8)
    marks[first_ends] = 1
    marks[second_ends] += 2
    kinds = marks[np.flatnonzero(marks)]
    first, second = kinds & 1, kinds >> 1
    return np.cumsum(first, dtype=np.int64) - first, np.cumsum(second, dtype=np.int64) - second, kinds == 3


def write_groups(a: list[int], b: list[int], first_group: np.ndarray, second_group: np.ndarray) -> str:
    """Groups as text: ``a1,a2|b1;a3|b2,b3``. The arrays name each token's group."""
    last_a = np.append(first_group[1:] != first_group[:-1], True)
    last_b = np.append(second_group[1:] != second_group[:-1], True)
    out = np.empty(2 * (len(a) + len(b)), object)
    at_a = np.arange(len(a)) + np.searchsorted(second_group, first_group, "left")
    at_b = np.arange(len(b)) + np.searchsorted(first_group, second_group, "right")
    out[2 * at_a], out[2 * at_b] = list(map(str, a)), list(map(str, b))
    out[2 * at_a + 1], out[2 * at_b + 1] = np.where(last_a, "|", ","), np.where(last_b, ";", ",")
    return "".join(out[:-1].tolist())


def _blocks(batch: pa.RecordBatch):
    """Rows of a batch in slices of bounded bytes; a longer text is alone."""
    sizes = np.cumsum(batch["text"].cast(pa.binary()).fill_null(b"").to_pandas().str.len().to_numpy(np.int64))
    start = 0
    while start < batch.num_rows:
        base = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, base + _BLOCK_BYTES, "right")))
        yield batch.slice(start, end - start)
        start = end


def _align(texts: list[str | None], words: Vocabularies, first_sizes: np.ndarray, second_sizes: np.ndarray) -> dict:
    """Columns that describe the alignment of each text."""
    encoded = [words.encode(t) if t else None for t in texts]
    rows = [k for k, e in enumerate(encoded) if e]
    columns = {"n_a": [0] * len(texts), "n_b": [0] * len(texts), "n_groups": [0] * len(texts), "n_links": [0] * len(texts),
               "groups": [""] * len(texts), "pairs": [[]] * len(texts), "pair_links": [[]] * len(texts)}
    for k in rows:
        a, b = (np.array(x, np.int64) for x in encoded[k])
        i, j, closed = token_links(np.cumsum(first_sizes[a]), np.cumsum(second_sizes[b]))
        group = np.cumsum(closed) - closed
        pairs, links = np.unique(a[i] * PAIR + b[j], return_counts=True)
        # A token's group is that of its last stretch.
        first_group = group[np.append(i[1:] != i[:-1], True)]
        second_group = group[np.append(j[1:] != j[:-1], True)]
        columns["n_a"][k], columns["n_b"][k] = len(a), len(b)
        columns["n_groups"][k], columns["n_links"][k] = int(closed.sum()), len(i)
        columns["groups"][k] = write_groups(*encoded[k], first_group, second_group)
        columns["pairs"][k], columns["pair_links"][k] = pairs, links
    return columns


def read_tokenizers(tokenizer_dir: str | None = None, first_file: str = FIRST_FILE,
                    second_file: str = SECOND_FILE) -> tuple[bytes, bytes]:
    """Contents of both vocabulary files in ``tokenizer_dir``, by default the
    folder that TOKENIZER_DIR names."""
    folder = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return (folder / first_file).read_bytes(), (folder / second_file).read_bytes()


def align_documents(docs: DataFrame, tokenizers: tuple[bytes, bytes]) -> DataFrame:
    """Encode each whole text by both tokenizers and align the tokens.

    Returns, for each row of ``docs(doc_id, text)``: doc_id; the numbers of
    tokens ``n_a`` and ``n_b``, of groups and of links (overlapping tokens);
    ``groups`` as text; ``pairs`` of linked ids, each with its ``pair_links`` in
    this text; and ``chunk``, which neighbouring rows share. Null and empty texts,
    and those whose bytes a tokenizer changes, have no tokens. ``tokenizers`` are
    the contents of the vocabulary files, which tasks get from Spark.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizers)

    def align(batches):
        words = load_vocabularies(*shared.value)
        sizes = [np.array(list(map(len, x))) for x in (words.first_bytes, words.second_bytes)]
        chunk, links = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            for block in _blocks(batch):
                columns = _align(block["text"].to_pylist(), words, *sizes)
                counts = {k: pa.array(columns[k], pa.int64()) for k in ("n_a", "n_b", "n_groups", "n_links")}
                lists = {k: pa.array(columns[k], pa.list_(pa.int64())) for k in ("pairs", "pair_links")}
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": block["doc_id"], **counts, "groups": pa.array(columns["groups"], pa.string()), **lists,
                     "chunk": pa.array([chunk] * block.num_rows, pa.int64())})
                links += sum(columns["n_links"])
                if links >= _CHUNK_LINKS:
                    chunk, links = chunk + 1, 0

    added = StructType.fromDDL("n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
                               "pairs array<bigint>, pair_links array<bigint>, chunk bigint")
    return docs.select("doc_id", "text").mapInArrow(align, StructType([docs.schema["doc_id"], *added.fields]))


def count_pairs(aligned: DataFrame, same: np.ndarray) -> DataFrame:
    """Links of each pair of ids in ``aligned(chunk, pairs, pair_links)``.

    Ids and their counterparts of the same bytes are added up in a vector per
    task, and have a null chunk; other pairs have a row for each chunk. Columns:
    chunk, pair, links."""
    shared = aligned.sparkSession.sparkContext.broadcast(same)

    def rows(chunk, pairs, links):
        return pa.RecordBatch.from_arrays([pa.array([chunk] * len(pairs), pa.int64()), pa.array(pairs), pa.array(links)],
                                          names=["chunk", "pair", "links"])

    def count(batches):
        same = shared.value
        regular, others, current = np.zeros(len(same), np.int64), [], None
        for batch in batches:
            chunks = batch["chunk"].to_numpy()
            for start, end in _runs(chunks):
                part = batch.slice(start, end - start)
                pairs, links = (part[c].flatten().to_numpy() for c in ("pairs", "pair_links"))
                first = pairs // PAIR
                alike = same[first] == pairs % PAIR
                np.add.at(regular, first[alike], links[alike])
                if current != chunks[start] and others:
                    yield rows(current, *_add_up(others))
                    others = []
                current = int(chunks[start])
                others = [_add_up([*others, (pairs[~alike], links[~alike])])]
        if others:
            yield rows(current, *_add_up(others))
        used = np.flatnonzero(regular)
        yield rows(None, used * PAIR + same[used], regular[used])

    return aligned.select("chunk", "pairs", "pair_links").mapInArrow(count, "chunk bigint, pair bigint, links bigint")


def _runs(values: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each run of equal values."""
    cuts = np.flatnonzero(values[1:] != values[:-1]) + 1
    return list(zip([0, *cuts.tolist()], [*cuts.tolist(), len(values)])) if len(values) else []


def _add_up(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of all parts with their summed links."""
    pairs, place = np.unique(np.concatenate([p for p, _ in parts]), return_inverse=True)
    links = np.zeros(len(pairs), np.int64)
    np.add.at(links, place, np.concatenate([n for _, n in parts]))
    return pairs, links


def total_pairs(counted: DataFrame) -> DataFrame:
    """The alignment of the two vocabularies: each pair with its ``total`` links,
    whether its bytes are the ``same``, and whether it is the ``best`` (most
    often linked, ties included) of its second id."""
    totals = counted.groupBy("pair").agg(F.sum("links").alias("total"), F.bool_or(F.isnull("chunk")).alias("same"))
    second = F.col("pair") % PAIR
    # One row for each id of the second vocabulary.
    highest = totals.groupBy(second.alias("second")).agg(F.max("total").alias("highest"))
    return totals.join(F.broadcast(highest), second == F.col("second")).select(
        "pair", "total", "same", (F.col("total") == F.col("highest")).alias("best"))


def rate_links(aligned: DataFrame, counted: DataFrame, totals: DataFrame, first_size: int) -> DataFrame:
    """Add to each row of ``aligned`` how common its links are in the corpus:
    ``n_best``, links whose pair is the best of its second id, and ``count_sum``,
    the sum of their pairs' totals. Rows of a chunk are rated together, with the
    totals of just the pairs that occur in it."""
    # At most one pair for each id of the first vocabulary.
    same = totals.where("same").select("pair", "total", "best").toArrow()
    known = {k: same[k].to_numpy() for k in ("pair", "total", "best")}
    vectors = np.full(first_size, -1, np.int64), np.zeros(first_size, np.int64), np.zeros(first_size, bool)
    for vector, values in zip(vectors, known.values()):
        vector[known["pair"] // PAIR] = values
    shared = aligned.sparkSession.sparkContext.broadcast(vectors)
    added = StructType.fromDDL("n_best bigint, count_sum bigint")
    kept = [f for f in aligned.schema.fields if f.name not in ("chunk", "pairs", "pair_links")]

    def rate(rows: pa.Table, found: pa.Table) -> pa.Table:
        regular, regular_total, regular_best = shared.value
        pairs, links = (rows[c].combine_chunks().flatten().to_numpy() for c in ("pairs", "pair_links"))
        first = pairs // PAIR
        alike = regular[first] == pairs
        total, best = regular_total[first], regular_best[first]
        order = np.argsort(found["pair"].to_numpy())
        place = order[np.searchsorted(found["pair"].to_numpy(), pairs[~alike], sorter=order)]
        total[~alike], best[~alike] = found["total"].to_numpy()[place], found["best"].to_numpy()[place]
        ends = np.cumsum(rows["pairs"].combine_chunks().value_lengths().to_numpy())
        sums = [np.diff(np.concatenate(([0], np.cumsum(x)))[ends], prepend=0) for x in (links * best, links * total)]
        return pa.table([*(rows[f.name] for f in kept), *map(pa.array, sums)], names=[*(f.name for f in kept), "n_best", "count_sum"])

    asked = counted.where("chunk is not null").select("chunk", "pair").join(totals.where("not same"), "pair")
    return (aligned.groupBy("chunk").cogroup(asked.select("chunk", "pair", "total", "best").groupBy("chunk"))
            .applyInArrow(rate, StructType([*kept, *added.fields])))


def document_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align the tokens of every document: doc_id, n_a, n_b, n_groups, n_links,
    n_best, count_sum and the SHA-256 of its groups as text (empty without
    tokens). See ``align_documents`` and ``rate_links``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    # Encoding costs most: it is done once, and read again from the written table.
    tokenizers = read_tokenizers(tokenizer_dir)
    aligned = materialize(align_documents(docs, tokenizers).withColumn("groups_sha256", digest).drop("groups"), "aligned")
    same = load_vocabularies(*tokenizers).same
    counted = materialize(count_pairs(aligned, same), "pair-links")
    totals = materialize(total_pairs(counted), "pair-totals")
    return rate_links(aligned, counted, totals, len(same)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
