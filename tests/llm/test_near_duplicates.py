"""Near-duplicate classes against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from gridwalk.llm.near_duplicates import jaccard_classes, keep_one_of_each_class
from tests.conftest import data_dir

SCHEMA = "doc_id bigint, text string, note string"


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    """(class id, links) by doc_id, comparing every pair of different texts."""
    sets = {}
    for _, text in rows:
        sets.setdefault(text if (text or "").split() else "", shingles(text))
    texts = list(sets)
    near = {t: {u for u in texts if u != t and sets[t] and len(sets[t] & sets[u]) >= 0.8 * len(sets[t] | sets[u])}
            for t in texts}
    group = {}
    for text in texts:
        todo, seen = [text], {text}
        while todo:
            for other in near[todo.pop()] - seen:
                seen.add(other)
                todo.append(other)
        group[text] = seen
    key = [(i, text if (text or "").split() else "") for i, text in rows]
    return {i: (min(j for j, u in key if u in group[t]), len(near[t])) for i, t in key}


def test_classes_and_links_equal_a_comparison_of_all_pairs(spark):
    made = random.Random(3)
    vocabulary = [f"w{k}" for k in range(400)]
    common = [made.choice(vocabulary) for _ in range(60)]
    texts = []
    for _ in range(25):
        base = [made.choice(vocabulary) for _ in range(made.choice([4, 30, 120, 400]))] + common * made.choice([0, 1])
        texts.append(" ".join(base))
        for _ in range(made.choice([0, 2, 12])):
            copy = list(base)
            for _ in range(made.choice([0, 1, 3])):
                copy[made.randrange(len(copy))] = made.choice(vocabulary)
            texts.append(" ".join(copy))
    rows = list(enumerate(texts))
    got = jaccard_classes(spark.createDataFrame(rows, "doc_id bigint, text string"), bucket=6).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in got} == brute_force(rows)


def test_odd_rows(spark):
    long = " ".join(f"word{k}" for k in range(30_000))
    docs = spark.createDataFrame([
        (1, None, "a"), (2, "", "b"), (3, " \n\t", "c"), (4, "same words here", "d"), (4, "same words here", "d"),
        (None, "same words here", "e"), (None, "alone", None), (7, long, "f"), (8, long + " end", "g")], SCHEMA)
    got = sorted(((r.doc_id, r.class_id, r.n_copies, r.n_links) for r in jaccard_classes(docs).collect()), key=str)
    assert got == sorted([(1, 1, 3, 0), (2, 1, 3, 0), (3, 1, 3, 0), (4, 4, 3, 0), (4, 4, 3, 0), (None, 4, 3, 0),
                          (None, None, 1, 0), (7, 7, 1, 1), (8, 7, 1, 1)], key=str)
    kept = keep_one_of_each_class(docs)
    assert kept.columns == docs.columns
    assert sorted((r.note for r in kept.collect()), key=str) == sorted(["a", "d", "f", None], key=str)
    assert jaccard_classes(docs.limit(0)).count() == 0


def test_stored_documents(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    got = {r.doc_id: (r.class_id, r.n_links) for r in jaccard_classes(docs).collect()}
    assert got == brute_force(rows)


@pytest.mark.parametrize("similarity, recall", [(0.8, 0.99), (0.9, 0.999)])
def test_more_runs_for_more_recall(similarity, recall):
    from gridwalk.llm.near_duplicates import runs_for_recall
    runs = runs_for_recall(similarity, recall)
    assert (1 - similarity ** 2) ** runs <= 1 - recall < (1 - similarity ** 2) ** (runs - 1)


def test_crowded_buckets_get_runs_for_all_their_picks(spark):
    from gridwalk.llm.near_duplicates import MAX_PICKS, _assign_buckets, pick_paths, planned_runs
    few, runs = planned_runs(0.8, 0.999)
    assert (1 - 0.8 ** 2) ** few + (1 - 0.8 ** MAX_PICKS) ** runs <= 0.001
    # Two groups of near-equal texts: one too large for a bucket, one small.
    rng, rows = np.random.default_rng(4), []
    for group, size in enumerate((60, 3)):
        common = rng.integers(1 << 62, size=400).astype(np.uint64)
        for k in range(size):
            own = np.concatenate([common, rng.integers(1 << 62, size=4).astype(np.uint64)])
            rows.append((f"{group}-{k}", pick_paths(own, runs, MAX_PICKS).view(np.int64).tolist()))
    picked = spark.createDataFrame(rows, "key string, paths array<array<bigint>>")
    homes = _assign_buckets(picked, 20, few).collect()
    assert max(h.run for h in homes if h.key[0] == "0") == runs - 1
    assert max(h.run for h in homes if h.key[0] == "1") == few - 1
