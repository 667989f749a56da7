"""Near-duplicate texts: a Jaccard similarity join over word shingles.

The join follows the chosen-path method. In each run a text picks one of its
shingles by a hash that all texts share, so that two texts with similarity s
pick the same one with probability s. Texts that picked alike share a bucket.
A crowded bucket is split again by a further pick, which depends on the picks
before it; a small bucket is compared pair by pair. Repeated runs raise the
share of pairs that met at least once to the recall asked for. Each further pick
parts some pairs, so texts from buckets still crowded after ``FEW_PICKS`` picks
take part in more runs.
"""

from __future__ import annotations

import math
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from gridwalk.llm.components import connected_components
from gridwalk.llm.shingles import SHINGLE_WORDS, mix, shingle_hashes
from gridwalk.session import shared_dir

SIMILARITY = 0.8
RECALL = 0.999
FEW_PICKS = 2
MAX_PICKS = 4
BUCKET = 200
# Bytes of a shingle's hash that travel to the buckets. Two texts of 20,000 words
# share one of 2^40 hashes by chance once in thousands of comparisons.
PACKED_BYTES = 5


def runs_for_recall(similarity: float, recall: float, picks: int = FEW_PICKS) -> int:
    """Runs after which a pair of just this similarity has met with the
    probability ``recall``, if its buckets need ``picks`` picks to be small."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** picks))


def planned_runs(similarity: float, recall: float) -> tuple[int, int]:
    """Runs for every text, and for texts from crowded buckets.

    A pair is missed only if it shares no bucket after ``FEW_PICKS`` picks in the
    first runs, or if it does, so both texts were crowded, and all picks part it in
    every run. Each may happen to half of the pairs that may be missed."""
    half = (1 + recall) / 2
    return runs_for_recall(similarity, half), runs_for_recall(similarity, half, MAX_PICKS)


def text_key() -> Column:
    """A 16-byte key that only equal texts share; texts without words count as equal."""
    has_word = F.col("text").rlike("[^\\x20\\x09-\\x0D]")
    return F.unhex(F.md5(F.when(has_word, F.col("text")).otherwise("")))


def pick_paths(shingles: np.ndarray, runs: int, picks: int) -> np.ndarray:
    """The path of picks of one text in every run, as an array (runs, picks)."""
    path = mix(np.arange(1, runs + 1, dtype=np.uint64))
    out = np.empty((runs, picks), np.uint64)
    for k in range(picks):
        path = mix(mix(shingles[None, :] ^ path[:, None]).min(axis=1) + path)
        out[:, k] = path
    return out


def jaccard_classes(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL,
                    words: int = SHINGLE_WORDS, bucket: int = BUCKET) -> DataFrame:
    """Group documents whose texts are linked by near-equal word shingles.

    Two texts are linked if the Jaccard similarity of their sets of
    ``words``-word shingles is at least ``similarity``. Returns one row for each
    row of ``docs``: doc_id, class_id (the smallest doc_id of all documents
    linked directly or through others), n_copies (rows with exactly this text)
    and n_links (other texts linked to this one).

    Null texts, and texts of white space only, are copies of each other.
    Repeated rows and null or repeated doc_ids are kept, each with its row;
    class_id is null only if all doc_ids of a class are. Other columns of
    ``docs`` are not read. An empty table gives an empty result.
    """
    keyed = docs.select("doc_id", text_key().alias("key"))
    texts = _text_classes(docs, similarity, recall, words, bucket)
    return keyed.join(texts.select("key", "class_id", "n_copies", "n_links"), "key").drop("key")


def keep_one_of_each_class(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL,
                           words: int = SHINGLE_WORDS, bucket: int = BUCKET) -> DataFrame:
    """The documents, with their columns, less all but one of each class of
    ``jaccard_classes``. The row with the smallest doc_id stays, one without
    doc_id only if its class has no other; of repeated rows one stays."""
    stays = _text_classes(docs, similarity, recall, words, bucket).where("key = kept_key").select(
        F.col("key").alias("_key"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("_id"))
    place = Window.partitionBy("_key", "_id").orderBy("_key", "_id")
    return (docs.withColumns({"_key": text_key(), "_id": F.coalesce(F.col("doc_id").cast("string"), F.lit(""))})
            .join(stays, ["_key", "_id"], "left_semi")
            .withColumn("_place", F.row_number().over(place)).where("_place = 1")
            .select(*docs.columns))


def _text_classes(docs: DataFrame, similarity: float, recall: float, words: int, bucket: int) -> DataFrame:
    """One row per distinct text: key, doc_id (its smallest), n_copies, class_id,
    n_links, and kept_key, the text that stands for its class."""
    shared_dir(docs.sparkSession)
    first_runs, runs = planned_runs(similarity, recall)
    keyed = docs.select("doc_id", "text", text_key().alias("key"))

    def paths(batches):
        for batch in batches:
            keys, flat = [], []
            for key, text in zip(batch["key"].to_pylist(), batch["text"].to_pylist()):
                shingles = shingle_hashes(text, words)
                if len(shingles):
                    keys.append(key)
                    flat.append(pick_paths(shingles, runs, MAX_PICKS).view(np.int64).tolist())
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.binary()), pa.array(flat, pa.list_(pa.list_(pa.int64())))],
                names=["key", "paths"])

    # Exact copies pick alike, so one row per text goes on.
    picked = (keyed.select("key", "text").mapInArrow(paths, "key binary, paths array<array<bigint>>")
              .groupBy("key").agg(F.first("paths").alias("paths")).checkpoint())
    homes = _assign_buckets(picked, bucket, first_runs).checkpoint()
    texts = keyed.groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("n_copies"))
    found = _compare_buckets(keyed, texts, homes, similarity, words, bucket).checkpoint()

    roots = connected_components(found.select(F.col("key").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("key").agg(F.sum("n_links").alias("n_links"))
    classes = roots.join(texts, "key").groupBy("root").agg(
        F.min("doc_id").alias("class_id"),
        F.min(F.struct(F.col("doc_id").isNull().alias("without"), "doc_id", "key"))["key"].alias("kept_key"))
    linked = roots.join(classes, "root").join(links, "key", "left").select("key", "class_id", "kept_key", "n_links")
    return texts.join(linked, "key", "left").select(
        "key", "doc_id", "n_copies", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("kept_key", "key").alias("kept_key"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def _assign_buckets(picked: DataFrame, bucket: int, first_runs: int) -> DataFrame:
    """The bucket of every text in every run: the first on its path that holds at
    most ``bucket`` texts, or the last. Only texts that shared a crowded bucket
    after ``FEW_PICKS`` picks in the first runs take part in later ones. Texts
    alone in a bucket are left out. Returns (key, run, node, size)."""
    every = picked.select("key", F.posexplode("paths").alias("run", "path"))
    homes, crowded = _place_runs(every.where(F.col("run") < first_runs), bucket)
    more, _ = _place_runs(every.where(F.col("run") >= first_runs).join(crowded, "key", "left_semi"), bucket)
    return homes.union(more)


def _place_runs(rest: DataFrame, bucket: int) -> tuple[DataFrame, DataFrame]:
    """(key, run, node, size) for some runs, and the keys crowded after ``FEW_PICKS`` picks."""
    done = crowded = None
    for k in range(MAX_PICKS):
        placed = rest.withColumn("node", F.col("path")[k])
        sizes = placed.groupBy("node").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        placed = placed.join(sizes, "node")
        if k + 1 < MAX_PICKS:
            placed = placed.checkpoint()
            rest = placed.where(F.col("size") > bucket).select("key", "run", "path")
            placed = placed.where(F.col("size") <= bucket)
        if k + 1 == FEW_PICKS:
            crowded = rest.select("key").distinct()
        placed = placed.select("key", "run", "node", "size")
        done = placed if done is None else done.union(placed)
    return done, crowded


def _compare_buckets(keyed: DataFrame, texts: DataFrame, homes: DataFrame, similarity: float,
                     words: int, bucket: int) -> DataFrame:
    """Compare all texts of every bucket. Returns (key, root, n_links): for each
    linked text and bucket, the smallest key that the bucket links it to, and
    the links that no earlier run has counted.

    A bucket that stayed crowded after the last pick is cut into parts, and each
    pair of parts is a task of its own.
    """
    runs_of = homes.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("run", "node", "size"))).alias("homes"))
    one_row = texts.select("key", "doc_id").join(runs_of, "key")
    members = keyed.alias("d").join(
        one_row.alias("o"), (F.col("d.key") == F.col("o.key")) & F.col("d.doc_id").eqNullSafe(F.col("o.doc_id"))
    ).select("d.key", "text", "homes")

    def spread(batches):
        for batch in batches:
            for key, text, homes in zip(*(batch[c].to_pylist() for c in ("key", "text", "homes"))):
                shingles = pack_hashes(np.unique(shingle_hashes(text, words) >> np.uint64(64 - 8 * PACKED_BYTES)))
                nodes = [h["node"] for h in homes]
                rows = []
                for home in homes:
                    parts = -(-home["size"] // bucket)
                    own = int.from_bytes(key[:4], "big") % parts
                    rows += [(home["node"], min(own, p), max(own, p), own) for p in range(parts)]
                for at in range(0, len(rows), 16):
                    some = rows[at:at + 16]
                    yield pa.RecordBatch.from_pydict({
                        "node": [r[0] for r in some], "low": [r[1] for r in some], "high": [r[2] for r in some],
                        "part": [r[3] for r in some], "key": [key] * len(some), "nodes": [nodes] * len(some),
                        "shingles": [shingles] * len(some)}, schema=spread_schema)

    spread_schema = pa.schema([("node", pa.int64()), ("low", pa.int32()), ("high", pa.int32()), ("part", pa.int32()),
                               ("key", pa.binary()), ("nodes", pa.list_(pa.int64())), ("shingles", pa.binary())])

    def compare(batches):
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, members in groupby(rows, key=itemgetter("node", "low", "high")):
            found = link_bucket({m["key"]: m for m in members}, similarity)
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*found), (pa.binary(), pa.binary(), pa.int64()))],
                    names=["key", "root", "n_links"])

    place = ["node", "low", "high"]
    return (members.mapInArrow(spread, "node bigint, low int, high int, part int, key binary, "
                                       "nodes array<bigint>, shingles binary")
            .repartition(*place).sortWithinPartitions(*place)
            .mapInArrow(compare, "key binary, root binary, n_links bigint"))


def pack_hashes(hashes: np.ndarray) -> bytes:
    """The lowest ``PACKED_BYTES`` bytes of each hash."""
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :PACKED_BYTES].tobytes()


def unpack_hashes(packed: bytes) -> np.ndarray:
    out = np.zeros((len(packed) // PACKED_BYTES, 8), np.uint8)
    out[:, :PACKED_BYTES] = np.frombuffer(packed, np.uint8).reshape(-1, PACKED_BYTES)
    return out.view("<u8").ravel()


def link_bucket(members: dict[bytes, dict], similarity: float) -> list[tuple[bytes, bytes, int]]:
    """Compare the texts of one bucket pair by pair: of one part with itself, or
    of two parts with each other. Gives (key, smallest key of its component in
    the bucket, links not counted by an earlier run) for each linked text."""
    if len(members) < 2:
        return []
    keys = sorted(members)
    rows = [members[k] for k in keys]
    sets = [unpack_hashes(r["shingles"]) for r in rows]
    sizes = np.array([len(s) for s in sets])
    linked = shared_counts(sets) >= similarity / (1 + similarity) * (sizes[:, None] + sizes[None, :]) - 1e-9
    if rows[0]["low"] != rows[0]["high"]:
        part = np.array([r["part"] for r in rows])
        linked &= part[:, None] != part[None, :]
    np.fill_diagonal(linked, False)
    if not linked.any():
        return []
    root, before = np.arange(len(keys)), None
    while before is None or (root != before).any():
        before, root = root, np.minimum(root, np.where(linked, root[None, :], len(keys)).min(axis=1))
    nodes = [set(r["nodes"]) for r in rows]
    out = []
    for i in np.flatnonzero(linked.any(axis=1)):
        earlier = rows[i]["nodes"][:rows[i]["nodes"].index(rows[i]["node"])]
        fresh = sum(nodes[j].isdisjoint(earlier) for j in np.flatnonzero(linked[i]))
        out.append((keys[i], keys[root[i]], int(fresh)))
    return out


def shared_counts(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """How many values each pair of sets shares, as a matrix. The values that at
    least two sets hold are taken ``columns`` at a time, so memory stays bounded."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, place, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.cumsum(held > 1) - 1
    keep = held[place] > 1
    owner, place = owner[keep], common[place[keep]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(place[-1]) + 1 if len(place) else 0, columns):
        a, b = np.searchsorted(place, [start, start + columns])
        table = np.zeros((len(sets), columns), np.float32)
        table[owner[a:b], place[a:b] - start] = 1
        total += table @ table.T
    total[np.diag_indices(len(sets))] = [len(s) for s in sets]
    return total


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents: doc_id, class_id, n_copies, n_links."""
    return jaccard_classes(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
