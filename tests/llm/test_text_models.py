"""The quality classifier, the language model and the quality rules."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from gridwalk.llm.factorisation_machine import FactorisationMachine, fit
from gridwalk.llm.language_model import score_texts, text_words
from gridwalk.llm.partial_matching import ORDER, ByteTrie, count_windows, suffix_counts, windows
from gridwalk.llm.quality_classifier import document_quality, fit_quality_model, keep_good_documents, score_quality
from gridwalk.llm.quality_rules import add_text_statistics, apply_quality_rules, log_ratios, mark_trusted
from tests.conftest import data_dir


def test_pair_term_equals_the_sum_over_all_pairs():
    rng = np.random.default_rng(1)
    model = FactorisationMachine(0.3, rng.normal(size=6), rng.normal(size=(6, 3)))
    x = np.array([0.5, 0, 1.5, 0, -1, 2])
    pairs = sum(model.factors[i] @ model.factors[j] * x[i] * x[j] for i in range(6) for j in range(i))
    used = np.flatnonzero(x)
    expected = 1 / (1 + math.exp(-(0.3 + model.weights @ x + pairs)))
    assert math.isclose(model.probability(used, x[used]), expected)


def test_learns_an_interaction_that_no_single_feature_shows():
    one = np.ones(2, np.float32)
    rows = [(np.array([a, 2 + b]), one) for a in (0, 1) for b in (0, 1)] * 100
    labels = np.array([a == b for a in (0, 1) for b in (0, 1)] * 100, int)
    model = fit(rows, labels, features=4)
    assert all((model.probability(*row) > 0.5) == label for row, label in zip(rows, labels))


def test_held_out_documents_are_told_apart(spark):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = document_quality(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 500
    assert sum(r.predicted == r.quality for r in rows) > 0.97 * len(rows)


def test_quality_scores_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5.0), (1, "", 5.0), (None, "a b", 5.0), (2, "x " * 50_000, None)],
                                 "doc_id bigint, text string, score double")
    labels = spark.createDataFrame([(1, 1), (2, 0), (2, None), (None, 1)], "doc_id bigint, quality int")
    scored = score_quality(docs, fit_quality_model(docs, labels)).collect()
    assert len(scored) == 4 and all(0 <= r.score <= 1 for r in scored)
    kept = keep_good_documents(docs, labels, keep_from=0.0)
    assert kept.columns == docs.columns and sorted(r.score or 0 for r in kept.collect()) == [0, 5, 5, 5]
    assert score_quality(docs.limit(0), fit_quality_model(docs, labels.limit(0))).count() == 0


def test_probabilities_of_all_next_bytes_sum_to_one():
    texts = [b"the cat sat on the mat".split(), b"the dog sat".split(), b"a cat".split()] * 3
    grams, n = count_windows(windows(texts)[0])
    counts = {}
    for length in range(ORDER + 1):
        low = Counter()
        for g, k in zip(grams.tolist(), n.tolist()):
            low[g & ((1 << 8 * (length + 1)) - 1)] += k
        counts[length] = np.array(list(low), np.uint64), np.array(list(low.values()))
    trie = ByteTrie(counts)
    for context in (b"he cat", b"xxxxxx", b"xx the", b"at the"):
        high = int.from_bytes(context, "big") << 8
        total = (10 ** trie.log10(np.array([high | b for b in range(256)], np.uint64))).sum()
        assert math.isclose(total, 1, abs_tol=1e-6)


def test_base_score_and_known_tokens(spark):
    docs = spark.createDataFrame([(1, "The cat\tsat"), (2, "the dog"), (3, None), (3, None), (None, "A new word cat"),
                                  (5, "the cat " * 20_000)], "doc_id bigint, text string")
    training = docs.where("doc_id < 4")
    counts = Counter(w for r in training.collect() for w in [*text_words(r.text), "end"])
    total, types = sum(counts.values()), len(counts)
    rows = score_texts(docs, F.col("doc_id") < 4).collect()
    assert len(rows) == 6
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in rows:
        tokens = [*text_words(texts[r.doc_id]), "end"]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[t] + 1) / (total + types + 1)) for t in tokens))
        assert r.score < 0
    assert score_texts(docs.limit(0), F.col("doc_id") < 4).count() == 0
    assert score_texts(docs, F.lit(False)).count() == 6


def test_zero_bytes_cost_and_clashing_columns_are_replaced(spark):
    docs = spark.createDataFrame([(1, "a\0b", "x"), (2, "ab", "y")], "doc_id int, text string, Score string")
    rows = {r.doc_id: r for r in score_texts(docs, F.lit(False)).collect()}
    assert rows[1].asDict().keys() == {"doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"}
    assert math.isclose(rows[1].score, -4 * math.log10(256), rel_tol=1e-6)
    assert math.isclose(rows[2].score, -3 * math.log10(256), rel_tol=1e-6)


def test_scores_use_every_context_of_a_large_corpus(spark):
    rng = np.random.default_rng(3)
    texts = ["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz "), 4000)) for _ in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    grams, n = count_windows(windows([text_words(t) for t in texts])[0])
    trie = ByteTrie(suffix_counts(grams, n, ORDER, 0))
    assert sum(len(level.grams) for level in trie.levels) > 1_500_000
    rows = score_texts(docs, F.lit(True)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert math.isclose(r.score, trie.log10(windows([text_words(texts[r.doc_id])])[0]).sum(), rel_tol=1e-6)


def statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = list(zip(words, words[1:], words[2:]))
    counts = Counter(runs)
    repeated = {k + j for k, run in enumerate(runs) if counts[run] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


def test_text_statistics(spark):
    texts = [None, "", " \n ", "a b c a b c", "x x x x", "a b\na b\n\na b", "né # <é> 50% é é", "w " * 3000,
             " ".join(f"w{k % 700}" for k in range(2000))]
    texts += [r.text for r in spark.read.parquet(f"{data_dir('odd')}/documents.parquet").limit(200).collect()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for r in add_text_statistics(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == statistics(texts[r.doc_id])


def test_rules_keep_good_and_drop_bad_documents(spark):
    folder = data_dir("sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    rows = apply_quality_rules(docs, labels.where("quality = 1 and doc_id % 2 = 0")).join(labels, "doc_id").collect()
    judged = [r for r in rows if r.doc_id % 2 and not r.base_failed]
    assert len(judged) > 100
    assert sum(r.kept == (r.quality == 1) for r in judged) > 0.97 * len(judged)
    assert apply_quality_rules(docs.limit(0), labels.limit(0)).count() == 0


def test_every_trusted_document_is_counted(spark):
    docs = spark.range(25_000).selectExpr("id doc_id", "concat('word', id) text")
    assert set(log_ratios(docs, docs)) == {0.0}


def test_trusted_ids_of_any_kind(spark):
    ids = [-40_000, -1, 0, 1, 8, 32_768, 32_769, 2 ** 62]
    docs = spark.createDataFrame([(i + d,) for i in ids for d in (0, 2)] + [(None,), (1,)], "doc_id bigint")
    trusted = spark.createDataFrame([(i,) for i in [*ids, None, 1]], "doc_id bigint")
    for kind in ("bigint", "string"):
        rows = mark_trusted(docs.select(docs.doc_id.cast(kind)), trusted.select(trusted.doc_id.cast(kind))).collect()
        assert len(rows) == 18 and all((r._trusted == 1) == (r.doc_id is not None and int(r.doc_id) in ids) for r in rows)
