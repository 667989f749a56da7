"""Decontamination, page text, mixing, sharding, token rollup and secret scan."""

from __future__ import annotations

import math
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridwalk.llm import mixing
from gridwalk.llm.contamination import drop_contaminated, find_contained_items
from gridwalk.llm.main_text import extract_main_text, main_text, surge_and_dive
from gridwalk.llm.mixing import fit_topics, rake, sample_mixture, sampling_probabilities, word_places
from gridwalk.llm.secrets import candidate_strings, scan_secrets
from gridwalk.llm.sharding import jump_shard, shard_documents
from gridwalk.llm.token_rollup import TokenRollup


def shingles(text):
    words = "".join(c for c in (text or "").lower() if c.isalnum() or c.isspace()).split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def test_items_in_long_documents_equal_a_full_search(spark):
    rng = np.random.default_rng(5)
    words = [f"w{k}" for k in range(3000)]
    items = [(k, " ".join(rng.choice(words, n))) for k, n in enumerate([6, 9, 20, 21, 40, 75, 150, 400] * 3)]
    docs = []
    for k in range(60):
        text = list(rng.choice(words, int(rng.choice([50, 800, 6000]))))
        for _, item in (items[i] for i in rng.choice(len(items), 2)):
            part = item.upper().split()
            if k % 3 == 0:
                part[len(part) // 2] = "changed,"
            at = int(rng.integers(len(text)))
            text[at:at] = part
        docs.append((k, " ".join(text)))
    held = {k: shingles(t) for k, t in docs}
    expected = {(k, i) for i, item in items for k in held
                if len(shingles(item) & held[k]) >= 0.8 * len(shingles(item))}
    frame, suite = spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string")
    found = find_contained_items(frame, suite)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected
    clean = {r.doc_id for r in drop_contaminated(frame, suite).collect()}
    assert clean == set(held) - {k for k, _ in expected}


def test_decontamination_of_odd_rows(spark):
    docs = spark.createDataFrame([(None, "one two three four five six"), (1, None), (2, ""), (2, "")], "doc_id bigint, text string")
    items = spark.createDataFrame([(9, "two three four five six"), (9, "two three four five six"), (None, None), (3, "")],
                                  "item_id bigint, text string")
    assert [tuple(r) for r in find_contained_items(docs, items).collect()] == [(None, 9, 1.0)]
    assert drop_contaminated(docs, items).count() == 3
    assert find_contained_items(docs, items.limit(0)).count() == 0


PARAGRAPH = "A paragraph with enough words in it to count as the text of an article, and a little more."


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("a &lt; b\n c", "a < b c"),
    (f"<head><title>T</title></head><nav>Home</nav><article><h1>Title &amp; more</h1><p>Short<br>line<p>{PARAGRAPH}"
     "<div class='ad'>Buy</div></article><footer>End", f"Title & more\nShort line\n{PARAGRAPH}"),
    (f"<ul><li>One<li>Two<li>Three</ul><div><p>{PARAGRAPH}</p><p>Short.</p><p>{PARAGRAPH}</p></div><div>Legal</div>",
     f"{PARAGRAPH}\nShort.\n{PARAGRAPH}"),
    (f"<div class=content><p>{PARAGRAPH}</p><script>var a = '<p>no</p>'</script><form>Name</form></div>"
     f"<div id=comments><p>{PARAGRAPH}</p></div>", PARAGRAPH),
    (f"<p>{PARAGRAPH}<p>{PARAGRAPH}<ul><li>First list item<li>Other list item<li>Third list item</ul><p>{PARAGRAPH}"
     "<ul><li>Salt<li>Pepper<li>Oil<li>Rice</ul><ul><li><a>Home</a></ul>",
     f"{PARAGRAPH}\n{PARAGRAPH}\nFirst list item\nOther list item\nThird list item\n{PARAGRAPH}\nSalt\nPepper\nOil\nRice"),
    (f"<main><p>{PARAGRAPH}<p>{PARAGRAPH}</main><article>Read this too</article>", f"{PARAGRAPH}\n{PARAGRAPH}"),
    (f"<article><p>{PARAGRAPH}</article><p>a<p>b<p>c<p>d<article>Second</article>", f"{PARAGRAPH}\nSecond"),
])
def test_main_text(page, text):
    assert main_text(page) == text


def test_windows_equal_a_plain_search():
    rng = np.random.default_rng(2)
    for _ in range(500):
        lengths = rng.integers(0, 60, rng.integers(0, 12)).tolist()
        surge = int(rng.integers(1, 150))
        # Every line of a window that reaches the surge and is long enough itself.
        kept = [k for k in range(len(lengths)) if 3 * lengths[k] >= surge]
        windows = [i for i in range(len(lengths)) if sum(lengths[i:i + 3]) >= surge]
        kept = [k for k in kept if windows and windows[0] <= k < windows[-1] + 3]
        assert surge_and_dive(lengths, surge) == ((kept[0], kept[-1] + 1) if kept else (0, 0))


@pytest.mark.parametrize("page, text", [
    ("<p title=it's>Some text here</p><p>More's</p>", "Some text here\nMore's"),
    ('<p title="a > b">One</p><p title=">Two</p>', "One\nTwo"),
    ("<article><p>Some text</article><p>Aside text of the page<article>More</article>", "Some text\nMore"),
    ("<p>Text<!-- never closed <p>x", "Text"), ("<p>1 < 2 and 3 <4", "1 < 2 and 3 <4"), ("<p>Text</3>more", "Text</3>more"),
])
def test_odd_markup(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("part", ["<li>item text", "<a ", '<a x="', "<! ", "<div>x", "</p", "<!--"])
def test_time_grows_with_the_length_of_a_page(part):
    start = time.perf_counter()
    main_text("<ul>" + part * 60_000)
    # A search that looks back over the page for each part takes minutes.
    assert time.perf_counter() - start < 20


def test_page_columns_stay(spark):
    pages = spark.createDataFrame([(1, "u", "<p>text", "x"), (1, "u", None, None)], "page_id int, url string, html string, text string")
    out = extract_main_text(pages)
    assert out.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted(map(tuple, out.collect())) == [(1, "u", "", 0), (1, "u", "text", 4)]


def test_raking_meets_all_margins():
    tokens = np.array([100, 50, 30, 20.0])
    groups, targets = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])], [np.array([0.5, 0.5]), np.array([0.6, 0.4])]
    sampled = tokens * rake(tokens, groups, targets, 60)
    for group, target in zip(groups, targets):
        assert np.allclose(np.bincount(group, sampled), 60 * target, atol=1e-3)


def test_mixture_follows_targets(spark):
    docs = spark.range(4000).selectExpr(
        "id doc_id", "if(id % 4 = 0, 'small', 'large') source", "if(id % 3 = 0, null, 'en') lang",
        "'a' topic", "repeat('word ', 10) text")
    targets = {"source": {"small": 0.5}}
    rows = sampling_probabilities(docs, targets, keep_tokens=0.4).groupBy("source").agg({"probability": "sum"}).collect()
    assert {r[0]: round(r[1] / 1600, 3) for r in rows} == {"small": 0.5, "large": 0.5}
    sample = sample_mixture(docs, targets, keep_tokens=0.4)
    assert sample.columns == docs.columns and abs(sample.count() - 1600) < 120
    assert sample_mixture(docs.limit(0)).count() == 0


def test_small_sources_have_weights_of_their_own(spark, monkeypatch):
    docs = spark.range(1000).selectExpr(
        "id doc_id", "if(id < 300, 'hot', concat('s', id)) source", "'en' lang", "'a' topic", "repeat('word ', 10) text")
    local = {r.doc_id: r.probability for r in sampling_probabilities(docs).collect()}
    assert len(local) == 1000
    assert max(local[k] for k in range(300)) < 0.3 and min(local[k] for k in range(300, 1000)) > 0.99
    monkeypatch.setattr(mixing, "LOCAL_CELLS", 10)
    table = {r.doc_id: r.probability for r in sampling_probabilities(docs).collect()}
    assert table.keys() == local.keys() and all(math.isclose(table[k], local[k], abs_tol=1e-6) for k in local)


def test_sampled_documents_keep_columns_named_like_the_results(spark):
    docs = spark.range(200).selectExpr("id doc_id", "'s' source", "'en' lang", "'some words' text", "999 n_tokens", "'p' Probability")
    rows = sample_mixture(docs, keep_tokens=1.0).collect()
    assert len(rows) == 200 and {(r.n_tokens, r.Probability) for r in rows} == {(999, "p")}


def test_topics_group_texts_by_their_words(spark):
    rng = np.random.default_rng(2)
    subjects = {"sea": "ship wave harbour sail tide", "kitchen": "flour oven bread butter salt", "sky": "cloud star moon wind rain"}
    rows = [(i, s, " ".join(["the", "and", *rng.choice(w.split(), 30)])) for i in range(60) for s, w in subjects.items()]
    docs = spark.createDataFrame([*rows, (None, None, None), (1, None, " "), (2, "long", "ship " * 100_000)],
                                 "doc_id int, subject string, text string")
    model = fit_topics(docs)
    found = {(s, int(model.topics(word_places((t or "").split())[None])[0])) for _, s, t in map(tuple, docs.collect())}
    assert (None, -1) in found and len(model.centres) <= mixing.TOPICS
    # No topic holds texts of two subjects.
    used = [k for s, k in found if s in subjects]
    assert len(used) >= 3 and len(used) == len(set(used))
    assert len(fit_topics(docs.limit(0)).centres) == 0


def test_mixing_reads_each_text_twice(spark):
    """Once to learn from it and once to describe it."""
    read = spark.sparkContext.accumulator(0)

    def text(k):
        read.add(1)
        return f"word{k % 7} and word{k % 5}" if k else None

    docs = spark.range(100).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit("en").alias("lang"),
                                   F.udf(text, "string")("id").alias("text"))
    rows = sampling_probabilities(docs).select("n_tokens", "topic").collect()
    assert read.value == 200 and len(rows) == 100 and sum(r.n_tokens for r in rows) == 297
    assert [r.topic for r in rows if not r.n_tokens] == ["none"]


def test_topics_are_fitted_on_every_text(spark):
    docs = spark.range(15_000).selectExpr("concat('word', id) text")
    texts = sum(word_places([f"word{i}"]) for i in range(15_000))
    counted = np.unique(np.nonzero(texts)[0])
    # Texts whose only word is hashed to the same place have the same counts.
    assert np.allclose(fit_topics(docs, topics=2, rounds=1).weights[counted], np.log((1 + len(counted)) / 2) + 0.01)


def test_shards_are_even_gapless_and_stable(spark):
    docs = spark.range(8000).selectExpr("if(id = 7, null, id) doc_id", "'x' shard", "id % 3 other")
    rows = shard_documents(docs, 8).withColumn("grown", jump_shard(docs.doc_id, 9)).collect()
    by_shard = {}
    for r in rows:
        by_shard.setdefault(r.shard, []).append(r.slot)
        assert r.grown in (r.shard, 8)
    assert all(sorted(s) == list(range(len(s))) and abs(len(s) - 1000) < 150 for s in by_shard.values())
    assert abs(sum(r.grown == 8 for r in rows) - 8000 / 9) < 150
    assert shard_documents(docs.limit(0)).count() == 0


def test_rollup_counts_each_batch_once(spark, scratch):
    schema = "doc_id int, source string, lang string, tokenizer string, op string, n_tokens int, previous_tokens int"
    first = spark.createDataFrame([(1, "a", "en", "t", "insert", 10, None), (1, "a", "en", "t", "insert", 10, None),
                                   (2, "a", "en", "t", "insert", 5, None), (3, None, None, "t", "insert", None, None),
                                   (4, "b", "en", "t", "insert", 4, None)], schema)
    second = spark.createDataFrame([(1, "a", "en", "t", "revise", 12, 10), (4, "b", "en", "t", "delete", 4, None),
                                    (2, "a", "en", "t", "rename", 1, 1)], schema)
    rollup = TokenRollup(spark, f"{scratch}/rollup")
    assert rollup.totals().count() == 0
    assert [rollup.commit(1, first), rollup.commit(1, first), rollup.commit(2, second), rollup.commit(2, second)] == [True, False, True, False]
    # A second attempt that also completed, as after a lost driver, is not added.
    spark.read.parquet(f"{scratch}/rollup/batch=2").drop("attempt").write.parquet(f"{scratch}/rollup/batch=2/attempt=z")
    assert {tuple(r) for r in TokenRollup(spark, f"{scratch}/rollup").totals().collect()} == {
        ("a", "en", "t", 2, 17), (None, None, "t", 1, 0)}


def test_secret_scan_learns_from_labels(spark):
    # All keys and checksums here are made up for the test.
    docs = spark.range(300).selectExpr(
        "id doc_id", "'src/app' source",
        "concat(repeat('plain words of text ', 5), if(id % 2 = 0, 'token = ', 'commit '), sha1(string(id)), ' and more') text")
    labels = docs.where("doc_id < 200").selectExpr("doc_id", "sha1(string(doc_id)) candidate", "int(doc_id % 2 = 0) is_secret")
    found = scan_secrets(docs.union(spark.sql("select null, null, null")), labels).collect()
    assert len(found) == 300
    assert all(r.is_secret == (r.doc_id % 2 == 0) and math.isclose(r.start, 100 + len("token = ") - (r.doc_id % 2)) for r in found)


def test_short_and_plain_strings_after_an_announcing_word():
    # Made-up credentials.
    text = 'password: hunter2, "token"="swordfish" and the key is Abc9; see commit 0123456789abcdef0123.'
    assert candidate_strings(text) == [(text.index(s), s) for s in ("hunter2", "swordfish", "Abc9", "0123456789abcdef0123")]
    assert candidate_strings("passwords matter; a keyword: no") == [] and candidate_strings("") == []


def test_short_passwords_are_told_from_plain_words(spark):
    # Made-up passwords of eight letters, and words in the same place.
    docs = spark.range(400).selectExpr(
        "string(id) doc_id", "'src' source",
        "if(id % 2 = 0, concat('db password: ', translate(substr(md5(string(id)), 1, 8), '0123456789', 'qwzxvkjyup'), ' end'),"
        " concat('the key is ', elt(int(id % 3) + 1, 'important', 'understanding', 'patience'), ' here')) text")
    strings = "if(text like 'db%', substring_index(substring_index(text, ' ', 3), ' ', -1), split(text, ' ')[3])"
    labels = docs.where("int(doc_id) < 300").selectExpr("doc_id", f"{strings} candidate", "int(text like 'db%') is_secret")
    rows = [r for r in scan_secrets(docs, labels).collect() if int(r.doc_id) >= 300]
    assert len(rows) == 100 and all(r.is_secret == (int(r.doc_id) % 2 == 0) for r in rows)
    # Without labels of both kinds all candidates get the same.
    for some, probability in ((labels.limit(0), 0.5), (labels.where("is_secret = 0"), 0.0), (labels.where("is_secret = 1"), 1.0)):
        assert {(r.probability, r.is_secret) for r in scan_secrets(docs, some).collect()} == {(probability, int(probability >= 0.5))}
    assert scan_secrets(docs.limit(0), labels).count() == 0
    long = spark.createDataFrame([("999", "word " * 200_000 + "password: hunter2", None)], "doc_id string, text string, source string")
    assert [r.start for r in scan_secrets(long, labels).collect()] == [1_000_010]
