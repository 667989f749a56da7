"""Benchmark decontamination: find short test items inside long documents.

A short item and a long document have little in common as whole sets, so plain
MinHash does not bring them together. The items are therefore partitioned by
size, and each size class is searched in document windows of about its own
size: an item that a window contains then shares a good part of the window's
shingles, and with it one of its minimum hashes. Every item found that way is
verified against the whole document by exact shingle containment.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

from gridwalk.llm.shingles import SHINGLE_WORDS, mix, shingle_hashes

CONTAINMENT = 0.8
HASHES = 40
# Items searched for in one pass over the documents; at about 1 KB each they
# and their minimum hashes take some 20 MB in each task.
ITEMS_PER_PASS = 20_000

_FINEST = 4
_MULTIPLIERS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
_LOOKUP_BITS = 22
_NEVER = np.uint64(2 ** 64 - 1)


class ItemIndex:
    """Test items by size class, with the minimum hashes of each."""

    def __init__(self, items: list[tuple], words: int, containment: float):
        self.words, self.containment = words, containment
        self.items, by_level = [], {}
        for item_id, text in items:
            shingles = np.unique(shingle_hashes(text, words, plain=True))
            if len(shingles):
                # Level k holds items of up to 2 * _FINEST * 2^k shingles.
                level = max(0, math.ceil(math.log2(len(shingles) / (2 * _FINEST))))
                by_level.setdefault(level, []).append(len(self.items))
                self.items.append((item_id, shingles))
        self.levels = {}
        for level, members in by_level.items():
            least = np.concatenate([block_minima(self.items[i][1], len(self.items[i][1])).ravel() for i in members])
            order = np.argsort(least, kind="stable")
            lookup = np.zeros(2 ** _LOOKUP_BITS, bool)
            lookup[least >> np.uint64(64 - _LOOKUP_BITS)] = True
            self.levels[level] = (least[order], np.repeat(members, HASHES)[order], lookup)

    def found_in(self, text: str | None) -> list[tuple[object, float]]:
        """(item id, containment) of every item that the text contains."""
        shingles = shingle_hashes(text, self.words, plain=True)
        if not len(shingles) or not self.levels:
            return []
        candidates: set[int] = set()
        blocks = block_minima(shingles, _FINEST)
        for level in range(max(self.levels) + 1):
            if level in self.levels:
                least, owner, lookup = self.levels[level]
                # Three blocks side by side hold any stretch of two blocks' length.
                wide = np.pad(blocks, ((0, 0), (0, 2)), constant_values=_NEVER)
                windows = np.minimum(np.minimum(wide[:, :-2], wide[:, 1:-1]), wide[:, 2:])
                hits = np.unique(windows[lookup[windows >> np.uint64(64 - _LOOKUP_BITS)]])
                first, last = np.searchsorted(least, hits), np.searchsorted(least, hits, side="right")
                for a, b in zip(first[last > first], last[last > first]):
                    candidates.update(owner[a:b].tolist())
            if blocks.shape[1] % 2:
                blocks = np.pad(blocks, ((0, 0), (0, 1)), constant_values=_NEVER)
            blocks = np.minimum(blocks[:, ::2], blocks[:, 1::2])
        if not candidates:
            return []
        held = np.unique(shingles)
        out = []
        for i in sorted(candidates):
            item_id, item = self.items[i]
            place = np.minimum(np.searchsorted(held, item), len(held) - 1)
            share = float(np.mean(held[place] == item))
            if share >= self.containment:
                out.append((item_id, share))
        return out


def block_minima(shingles: np.ndarray, length: int) -> np.ndarray:
    """The minimum of every hash function over each block of ``length`` shingles."""
    step = length * max(1, 32_768 // length)
    parts = []
    for start in range(0, len(shingles), step):
        some = shingles[start:start + step]
        parts.append(np.minimum.reduceat(some[None, :] * _MULTIPLIERS[:, None], np.arange(0, len(some), length), axis=1))
    return np.concatenate(parts, axis=1)


def _indexes(items: DataFrame, words: int, containment: float) -> Iterator:
    """Broadcast indexes that together hold all items, a bounded number in each."""
    items = items.select("item_id", "text").where("text is not null").distinct()
    passes = max(1, math.ceil(items.count() / ITEMS_PER_PASS))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    for k in range(passes):
        rows = [tuple(r) for r in items.where(part == k).collect()]
        yield items.sparkSession.sparkContext.broadcast(ItemIndex(rows, words, containment))


def find_contained_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT,
                         words: int = SHINGLE_WORDS) -> DataFrame:
    """Every pair of a document and a test item that it contains.

    Returns (doc_id, item_id, containment): the share of the item's distinct
    ``words``-word shingles that the whole document holds, where it is at least
    ``containment``. Letter case and ASCII punctuation are ignored.

    Null or empty texts contain nothing and are contained in nothing. An item
    of fewer than ``words`` words is found only in a document of just these
    words. Repeated documents each give their rows, repeated items count once;
    null ids are carried along. Other columns are not read.
    """
    doc_type, item_type = docs.schema["doc_id"].dataType, items.schema["item_id"].dataType
    schema = StructType([StructField("doc_id", doc_type), StructField("item_id", item_type),
                         StructField("containment", DoubleType())])
    arrow = to_arrow_schema(schema)
    found = None
    for index in _indexes(items, words, containment):
        def search(batches, index=index):
            for batch in batches:
                rows = [{"doc_id": doc_id, "item_id": item_id, "containment": share}
                        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())
                        for item_id, share in index.value.found_in(text)]
                yield pa.RecordBatch.from_pylist(rows, schema=arrow)

        part = docs.select("doc_id", "text").mapInArrow(search, schema)
        found = part if found is None else found.union(part)
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT,
                      words: int = SHINGLE_WORDS) -> DataFrame:
    """The documents, with all their columns, that contain none of the test items.
    Cases are treated as in ``find_contained_items``; null texts stay."""
    for index in _indexes(items, words, containment):
        def keep_clean(batches, index=index):
            for batch in batches:
                yield batch.filter(pa.array([not index.value.found_in(t) for t in batch["text"].to_pylist()], pa.bool_()))

        docs = docs.mapInArrow(keep_clean, docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the documents: doc_id, item_id, containment."""
    return find_contained_items(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                                spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
