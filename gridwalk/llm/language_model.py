"""Language-model scores: how probable each text is under the corpus.

The model is a byte-context trie (see ``partial_matching``) counted over all
training texts. It is never held whole: each part of it knows the contexts with
certain last bytes and is a group of rows in a shuffle. Chunks of texts send
their distinct windows, with their counts in training texts, to the parts and get
back what each costs. The same rows carry the chunk's distinct words and bring back
how often each occurs in training: a unigram word model with add-one smoothing
gives a base score to compare with.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import BinaryType, DoubleType, LongType, StructField, StructType

from gridwalk.llm.partial_matching import (ORDER, PART_CONTEXT, ByteTrie, add_counts, count_windows, pack_numbers, part_of,
                                           suffix_counts, unpack_numbers, windows, windows_by_text)
from gridwalk.llm.quality_classifier import is_held_out
from gridwalk.session import materialize

# Characters of text for each part of the trie, and the fewest parts.
PART_CHARS = 16_000_000
LEAST_PARTS = 64
# Characters of text, about, that ask for the costs of their windows together.
ASK_CHARS = 16_000_000
# Texts, and about how many of their bytes, that are turned into windows at a time.
_TEXTS = 256
_GROUP = 1_000_000

_PACK = "part int, chunk bigint, grams binary, n binary, words binary, times binary"
_ANSWER = "part int, chunk bigint, grams binary, costs binary, words binary, times binary, types bigint, tokens bigint"
_SCORES = StructType([StructField("n_tokens", LongType()), StructField("n_known", LongType()),
                      StructField("word_logs", DoubleType()), StructField("score", DoubleType()),
                      StructField("types", LongType()), StructField("tokens", LongType())])


def text_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def _groups(batch: pa.RecordBatch):
    """Rows that follow each other in one chunk, as (chunk, first row, word lists)."""
    chunks, texts = batch["chunk"].to_pylist(), batch["text"].to_pylist()
    start = size = 0
    for end in range(1, len(chunks) + 1):
        size += int.from_bytes(texts[end - 1][:8], "little")
        if end == len(chunks) or chunks[end] != chunks[start] or end - start == _TEXTS or size > _GROUP:
            yield chunks[start], start, [_unpack_words(t) for t in texts[start:end]]
            start, size = end, 0


def _by_part(part: np.ndarray) -> tuple[np.ndarray, dict[int, slice]]:
    """An order that brings each part's items together, and where they are in it."""
    order = np.argsort(part, kind="stable")
    part = part[order]
    starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]])) if len(part) else np.zeros(0, int)
    return order, {int(part[a]): slice(a, b) for a, b in zip(starts, np.append(starts[1:], len(part)))}


def _pack_words(words: list[bytes]) -> bytes:
    """Words as compressed text, after its length in eight bytes."""
    text = b" ".join(words)
    return len(text).to_bytes(8, "little") + pa.compress(text, "zstd", asbytes=True)


def _unpack_words(packed: bytes) -> list[bytes]:
    return pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True).split()


def _questions(chunk: int, counts: list[tuple[np.ndarray, np.ndarray]], words: dict[bytes, int], parts: int):
    """A row for each part of the trie that a chunk needs: its windows and words, and how
    often they occur in training texts."""
    grams, n = add_counts(counts)
    order, spans = _by_part(part_of(grams, parts))
    grams, n = grams[order], n[order]
    names, times = np.array([*words, None], object)[:-1], np.fromiter(words.values(), np.int64, len(words))
    order, word_spans = _by_part(np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % parts)
    names, times = names[order], times[order]
    schema = pa.schema([("part", pa.int32()), ("chunk", pa.int64()), *((c, pa.binary()) for c in ("grams", "n", "words", "times"))])
    rows = []
    for part in spans.keys() | word_spans.keys():
        some, named = spans.get(part, slice(0)), word_spans.get(part, slice(0))
        rows.append({"part": part, "chunk": chunk, "grams": pack_numbers(grams[some]), "n": pack_numbers(n[some]),
                     "words": _pack_words(names[named].tolist()), "times": pack_numbers(times[named])})
    return pa.RecordBatch.from_pylist(rows, schema)


def pack_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with the packed words of each text in its place: half the bytes to write and to shuffle."""
    def pack(batches):
        for batch in batches:
            place = batch.schema.get_field_index("text")
            packed = pa.array([_pack_words(text_words(text)) for text in batch["text"].to_pylist()], pa.binary())
            yield batch.set_column(place, pa.field("text", pa.binary()), packed)

    return docs.mapInArrow(pack, StructType([StructField("text", BinaryType()) if f.name == "text" else f for f in docs.schema]))


def count_short_windows(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Windows with one context byte less than parts are cut by, and their counts
    in all training rows of ``texts(chunk, learns, text)``. There are at most
    256 ** PART_CONTEXT of them."""
    low = np.uint64((1 << 8 * PART_CONTEXT) - 1)

    def count(batches):
        found = []
        for batch in batches:
            for _, _, rows in _groups(batch):
                found.append(count_windows((windows(rows)[0] & low).astype(np.uint32)))
                if len(found) > 64:
                    found = [add_counts(found)]
        if found:
            values, n = add_counts(found)
            yield pa.RecordBatch.from_arrays([pa.array(values, pa.int64()), pa.array(n, pa.int64())], names=["gram", "n"])

    table = texts.where("learns").select("chunk", "text").mapInArrow(count, "gram bigint, n bigint").groupBy("gram").agg(
        F.sum("n").alias("n")).toArrow()
    return table["gram"].to_numpy().astype(np.uint64), table["n"].to_numpy()


def chunk_answers(texts: DataFrame, parts: int) -> DataFrame:
    """What the distinct windows of each chunk of ``texts(chunk, learns, text)`` cost
    under the trie of all training rows, and how often its words occur in them.
    Rows without chunk hold the training words (types and tokens) of one part."""
    short = texts.sparkSession.sparkContext.broadcast(suffix_counts(*count_short_windows(texts), PART_CONTEXT - 1, 0))

    def ask(batches):
        chunk, counts, words = None, [], Counter()
        for batch in batches:
            learns = np.array(batch["learns"].to_pylist(), np.int64)
            for now, start, rows in _groups(batch):
                if counts and now != chunk:
                    yield _questions(chunk, counts, words, parts)
                    counts, words = [], Counter()
                chunk = now
                taught = learns[start:start + len(rows)]
                grams, first, owner = windows_by_text(rows)
                counts.append((grams, np.add.reduceat(taught[owner], first)))
                if len(counts) > 32:
                    counts = [add_counts(counts)]
                words.update(chain.from_iterable(row for row, yes in zip(rows, taught) if yes))
                for row, yes in zip(rows, taught):
                    if not yes:
                        words.update(dict.fromkeys(row, 0))
        if counts:
            yield _questions(chunk, counts, words, parts)

    def answer(batches):
        rows = (row for batch in batches for some in range(0, batch.num_rows, 16) for row in batch.slice(some, 16).to_pylist())
        for part, packs in groupby(rows, key=itemgetter("part")):
            # Packed rows are small, so all of a part wait here until it has learnt from each.
            packs = list(packs)
            learnt, size, known = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))], 0, Counter()
            for pack in packs:
                grams, n = unpack_numbers(pack["grams"], np.uint64), unpack_numbers(pack.pop("n"), np.int64)
                learnt.append((grams[n > 0], n[n > 0]))
                size += len(grams)
                if size > max(_GROUP, 2 * len(learnt[0][0])):
                    learnt, size = [add_counts(learnt)], 0
                for word, times in zip(_unpack_words(pack["words"]), unpack_numbers(pack.pop("times"), np.int64).tolist()):
                    if times:
                        known[word] += times
            trie = ByteTrie(short.value | suffix_counts(*add_counts(learnt), ORDER, PART_CONTEXT))
            yield pa.RecordBatch.from_pylist([{"part": part, "types": len(known), "tokens": sum(known.values())}], schema)
            for pack in packs:
                costs = trie.log10(unpack_numbers(pack["grams"], np.uint64)).astype(np.float32)
                times = np.array([known[w] for w in _unpack_words(pack["words"])], np.int64)
                yield pa.RecordBatch.from_pylist([{**pack, "costs": pack_numbers(costs), "times": pack_numbers(times)}], schema)

    schema = pa.schema([("part", pa.int32()), ("chunk", pa.int64()), *((c, pa.binary()) for c in ("grams", "costs", "words", "times")),
                        ("types", pa.int64()), ("tokens", pa.int64())])
    return (texts.select("chunk", "learns", "text").mapInArrow(ask, _PACK)
            .repartition("part").sortWithinPartitions("part").mapInArrow(answer, _ANSWER))


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word occurs in all ``texts(text)``: (word binary, n)."""
    def count(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, _TEXTS):
                counts = Counter()
                for text in batch["text"].slice(start, _TEXTS).to_pylist():
                    counts.update(text_words(text))
                yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
                                                 names=["word", "n"])

    return texts.select("text").mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def score_texts(docs: DataFrame, learns: Column) -> DataFrame:
    """Score every whole text of ``docs`` with models learnt from those rows for
    which ``learns`` holds (null: it doesn't).

    Adds to the columns of ``docs`` (less text): n_tokens (words and one end),
    n_known (tokens that occur in training), train_tokens, base_score (log10
    probability under the word model) and score (log10 probability under the
    byte-context trie). They replace columns of these names. A null or empty text
    is only an end. Repeated rows and null ids keep one result each. Without
    training texts nothing is known and every byte is equally likely.
    """
    added = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    kept = [c for c in docs.columns if c.lower() not in ("text", *added)]
    size = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    # Row numbers follow each other in a partition, so their high bits make chunks.
    # They are written once: a repeated computation could number the rows anew.
    low_bits = min(32, int(math.log2(max(1, ASK_CHARS * size[0] / max(1, size[1])))))
    texts = materialize(pack_texts(docs.select(
        F.monotonically_increasing_id().alias("row"), F.coalesce(learns, F.lit(False)).alias("learns"), "text",
        F.struct(F.lit(0).alias("none"), *kept).alias("kept"))), "texts").withColumn("chunk", F.shiftright("row", low_bits))
    answers = chunk_answers(texts, max(LEAST_PARTS, size[1] // PART_CHARS))

    def score(batches):
        chunk, some, grams, times = None, [], None, {}
        for batch in batches:
            result = pa.schema([batch.schema.field("kept"), *(
                (f.name, pa.float64() if f.dataType == DoubleType() else pa.int64()) for f in _SCORES)])
            new = batch["row"].is_null().to_numpy(zero_copy_only=False)
            # Answers come before the texts of their chunk.
            turns = [0, *(np.flatnonzero(new[1:] != new[:-1]) + 1), len(new)]
            for a, b in zip(turns, turns[1:]):
                if a == b:
                    continue
                piece = batch.slice(a, b - a)
                if new[a]:
                    totals = piece.filter(piece["chunk"].is_null())
                    if totals.num_rows:
                        yield pa.RecordBatch.from_pylist(totals.select(["types", "tokens"]).to_pylist(), result)
                        piece = piece.filter(piece["chunk"].is_valid())
                    for pack in piece.select(["chunk", "grams", "costs", "words", "times"]).to_pylist():
                        if pack["chunk"] != chunk:
                            chunk, some, grams, times = pack["chunk"], [], None, {}
                        some.append((unpack_numbers(pack["grams"], np.uint64), unpack_numbers(pack["costs"], np.float32)))
                        times.update(zip(_unpack_words(pack["words"]), unpack_numbers(pack["times"], np.int64).tolist()))
                    continue
                if grams is None:
                    grams, costs = map(np.concatenate, zip(*some))
                    order = np.argsort(grams)
                    grams, costs, some = grams[order], costs[order].astype(float), []
                for _, start, rows in _groups(piece):
                    found, first, owner = windows_by_text(rows)
                    cost = np.repeat(costs[np.searchsorted(grams, found)], np.diff(np.append(first, len(owner))))
                    sizes = np.array([len(words) for words in rows])
                    known = np.fromiter(map(times.__getitem__, chain.from_iterable(rows)), np.int64, sizes.sum())
                    of = np.repeat(np.arange(len(rows)), sizes)
                    none = pa.nulls(len(rows), pa.int64())
                    yield pa.RecordBatch.from_arrays([
                        piece["kept"].slice(start, len(rows)), pa.array(sizes + 1, pa.int64()),
                        pa.array(np.bincount(of[known > 0], minlength=len(rows)), pa.int64()),
                        pa.array(np.bincount(of, np.log10(known + 1), len(rows)), pa.float64()),
                        pa.array(np.bincount(owner, cost, len(rows)), pa.float64()), none, none], schema=result)

    asked = texts.select("chunk", "row", "text", "kept").unionByName(answers.drop("part"), allowMissingColumns=True)
    fields = StructType([StructField("kept", texts.schema["kept"].dataType), *_SCORES.fields])
    # Written, because the totals of all words are known only when every part has answered.
    scored = materialize(asked.repartition("chunk").sortWithinPartitions("chunk", "row").mapInArrow(score, fields), "scores")
    ends = texts.where("learns").count()
    types, tokens = scored.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("types", "tokens"))).first()
    types, tokens = types + (ends > 0), tokens + ends
    base = F.col("word_logs") + math.log10(ends + 1) - F.col("n_tokens") * math.log10(tokens + types + 1)
    return scored.where("n_tokens IS NOT NULL").select(
        *(F.col("kept")[c].alias(c) for c in kept), "n_tokens", (F.col("n_known") + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"), "score")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents, learning from six sevenths of them: doc_id, held_out,
    n_tokens, n_known, train_tokens, base_score, score."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    held_out = is_held_out(F.col("doc_id"), 7, 2)
    return score_texts(docs.withColumn("held_out", held_out), ~held_out)
