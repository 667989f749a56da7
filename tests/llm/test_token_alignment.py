"""Tokenizer alignment against a loop over single tokens."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from gridwalk.llm.token_alignment import align_documents, document_alignment, read_tokenizers, token_links
from gridwalk.llm.vocabularies import load_vocabularies

TEXTS = ["the cat", "the cat", None, "", " ", "aaa aaaa aaaaaa", "naïve café ☕\n\n  x", "<s> <|endoftext|>", "a▁b",
         "internationalisation of tokenizers", "de l'être\tà 12345678", "的一是在", "\x00\r\n", "word " * 3000, "a" * 20_000]


def aligned_one_by_one(words, a, b):
    """Groups and links found by walking both token lists."""
    groups, links, left, right = [([], [])], [], 0, 0
    while a:
        first, second = left + len(words.first_bytes[a[0]]), right + len(words.second_bytes[b[0]])
        links.append((a[0], b[0]))
        if first <= second:
            left, a = first, a[1:]
            groups[-1][0].append(links[-1][0])
        if second <= first:
            right, b = second, b[1:]
            groups[-1][1].append(links[-1][1])
        if left == right:
            groups.append(([], []))
    return groups[:-1], links


def test_links_of_overlapping_tokens():
    # Tokens end at 2, 3, 6 on one side and at 1, 3, 4, 6 on the other.
    i, j, closed = token_links(np.array([2, 3, 6]), np.array([1, 3, 4, 6]))
    assert list(zip(i.tolist(), j.tolist())) == [(0, 0), (0, 1), (1, 1), (2, 2), (2, 3)]
    assert closed.tolist() == [False, False, True, False, True]


def test_encoder_equals_the_vocabulary_file_s_own_library():
    words = load_vocabularies(*read_tokenizers())
    own = Tokenizer.from_str(read_tokenizers()[0].decode())
    own.encode_special_tokens = True
    assert all(words.first.encode_ordinary(t) == own.encode(t, add_special_tokens=False).ids for t in TEXTS if t)


def test_documents_equal_a_token_by_token_count(spark, tmp_path):
    docs = spark.createDataFrame([(k or None, t, "x") for k, t in enumerate(TEXTS)], "doc_id bigint, text string, n_a string")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    words, counts, expected = load_vocabularies(*read_tokenizers()), Counter(), {}
    for k, text in enumerate(TEXTS):
        encoded = words.encode(text) if text else None
        expected[k or None] = (*map(len, encoded or ((), ())), *(aligned_one_by_one(words, *encoded) if encoded else ((), ())))
        counts.update(expected[k or None][3])
    best = {b: max(n for (_, y), n in counts.items() if y == b) for _, b in counts}
    rows = document_alignment(spark, str(tmp_path)).collect()
    assert len(rows) == len(TEXTS) and expected[8][:2] == (0, 0)
    for r in rows:
        n_a, n_b, groups, links = expected[r.doc_id]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert r[1:] == (n_a, n_b, len(groups), len(links), sum(counts[p] == best[p[1]] for p in links),
                         sum(counts[p] for p in links), hashlib.sha256(text.encode()).hexdigest() if text else "")


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert align_documents(docs, read_tokenizers()).count() == 0
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert document_alignment(spark, str(tmp_path)).count() == 0
