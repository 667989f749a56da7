"""Toxicity: segments against a full search, the calibration, and held-out texts."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings, strategies as st

from gridwalk.llm.scoring_segments import maximal_segments
from gridwalk.llm.toxicity import document_toxicity, fit_extremes, fit_toxicity_model, score_toxicity
from tests.conftest import data_dir


def searched_segments(scores, start=0):
    """The best segment (shortest, then first, of equal ones) and those beside it."""
    sums = [(sum(scores[a:b]), a - b, -a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    best = max(sums, default=(0, 0, 0, 0))
    if best[0] <= 0:
        return []
    a, b = -best[2], best[3]
    return [*searched_segments(scores[:a], start), (best[0], start + a, start + b), *searched_segments(scores[b:], start + b)]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(-4, 4), max_size=14))
def test_segments_equal_a_full_search(scores):
    found = maximal_segments(np.array(scores, float))
    expected = searched_segments(scores)
    assert sum(s for s, _, _ in found) == sum(s for s, _, _ in expected)
    assert max(found, default=(0,))[0] == max(expected, default=(0,))[0]
    assert all(sum(scores[a:b]) == s > 0 for s, a, b in found)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.floats(-3, 3).map(lambda x: x + 1e-7 * (hash(x) % 1000)), max_size=14))
def test_segments_without_ties_are_the_same(scores):
    found = maximal_segments(np.array(scores, float))
    assert [x[1:] for x in found] == [x[1:] for x in searched_segments(scores)] or len(set(scores)) < len(scores)


def test_extreme_value_law_is_found_again():
    rng = np.random.default_rng(5)
    words = rng.integers(50, 5000, 20_000)
    # Drawn from P(best < s) = exp(-0.2 n exp(-1.5 s)).
    best = (np.log(0.2 * words) - np.log(-np.log(rng.random(len(words))))) / 1.5
    decay, rate = fit_extremes(words, best)
    assert abs(decay - 1.5) < 0.03 and abs(np.log(rate * np.exp(decay * best.min()) / 0.2)) < 0.2


def test_held_out_documents_are_told_apart(spark):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").where("toxic is not null").collect()
    toxic = [r.predicted for r in rows if r.toxic]
    clean = [r.predicted for r in rows if not r.toxic]
    assert sum(toxic) > 0.85 * len(toxic) > 50 and sum(clean) < 0.02 * len(clean)


def toy_corpus(spark):
    # Made up for the test: "vorbs" marks toxic texts.
    rows = [(k, f"a plain text number {k} about lakes" + (" you vorbs vorbs" if k % 4 == 0 else ""), k) for k in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score int")
    return docs, docs.selectExpr("doc_id", "int(doc_id % 4 = 0) as toxic")


def test_passages_are_places_in_the_text(spark):
    docs, labels = toy_corpus(spark)
    model = fit_toxicity_model(docs, labels)
    text = "İİ plain text about lakes " * 20 + "VORBS vorbs, vorbs" + " plain text about lakes" * 20
    (row,) = score_toxicity(spark.createDataFrame([(7, text)], "doc_id bigint, text string"), model).collect()
    assert row.score > 0.5 and [text[p.start:p.end] for p in row.passages] == ["VORBS vorbs, vorbs"]


def test_odd_rows_and_labels(spark):
    docs, labels = toy_corpus(spark)
    odd = spark.createDataFrame([(1, None), (1, ""), (None, "vorbs"), (2, "7 !"), (3, "lake " * 100_000)],
                                "doc_id bigint, text string")
    for some in (labels, labels.where("toxic = 1"), labels.limit(0), labels.selectExpr("doc_id", "int(null) as toxic")):
        scored = score_toxicity(odd, fit_toxicity_model(docs, some)).collect()
        assert len(scored) == 5 and all(0 <= r.score <= 1 for r in scored)
    assert {r.score for r in scored} == {0.5}
    assert score_toxicity(odd.limit(0), fit_toxicity_model(docs.limit(0), labels)).count() == 0
