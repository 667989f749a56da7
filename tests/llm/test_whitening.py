"""Embedding whitening against NumPy on rows built here."""

from __future__ import annotations

import numpy as np

from gridwalk.llm.whitening import (distinct_vectors, embedding_components, fit_whitening, pack_vector,
                                    quantised_vectors, unpack_vectors)


def table(spark, rows, schema="vec_id bigint, embedding array<float>"):
    return spark.createDataFrame(rows, schema)


def store(spark, folder, rows):
    table(spark, rows).write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


def test_packing_keeps_the_numbers_and_tells_vectors_apart():
    vectors = [[0, 1], [-128, 127], [128, 0], [2 ** 31, -1], [-2 ** 63, 2 ** 63 - 1], []]
    packed = [pack_vector(np.array(v, np.int64)) for v in vectors]
    assert len(set(packed)) == len(vectors)
    assert unpack_vectors(packed, 2).tolist() == [*vectors[:-1], [0, 0]]


def test_components_equal_a_direct_computation(spark, tmp_path):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(60, 6)) * [3, 2, 1.5, 1, 0.5, 0.2] + 1
    vectors = np.vstack([vectors, [vectors[0]] * 40]).astype(np.float32)  # one vector has 41 copies
    odd = [(900, None), (901, [1.0, None] + [0.0] * 4), (902, [float("nan")] * 6), (903, [float("inf")] * 6)]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(0, vectors[0].tolist()), (None, vectors[1].tolist())]
    found = embedding_components(spark, store(spark, tmp_path / "a", rows + odd)).toPandas()

    x = np.floor(256 * vectors.astype(float)).astype(int)
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    variances, directions = np.linalg.eigh(np.cov(fitted.T, bias=True))
    assert len(found) == 4 * len(rows) and set(found.n) == {n} and found.identity_error.max() < 1e-9
    for row in found[found.vec_id >= 0].itertuples():
        vector = x[int(row.vec_id)]
        expected = (vector - sums / n) @ directions[:, -row.component] / np.sqrt(variances[-row.component])
        assert np.isclose(abs(row.whitened), abs(expected)) and row.deviation == ((n * vector - sums) ** 2).sum()
        assert np.isclose(row.explained, variances[-row.component] / variances.sum())


def test_copies_can_weigh_in_the_covariance(spark):
    rows = [(k, v) for k, v in enumerate([[0.0, 0.0], [1.0, 0.0], [1.0, 0.0], [0.0, 2.0]])]
    distinct = distinct_vectors(quantised_vectors(table(spark, rows)))
    x = np.array([v for _, v in rows]) * 256
    weighted = fit_whitening(distinct, components=2, weight_by_copies=True)
    assert weighted.n == 4 and np.isclose(weighted.total_variance, np.trace(np.cov(x.T, bias=True)))
    assert fit_whitening(distinct).n == 3


def test_no_rows_equal_rows_and_huge_entries(spark, tmp_path):
    columns = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    for name, rows in (("none", []), ("equal", [(1, [1.0, 2.0]), (2, [1.0, 2.0])]), ("bare", [(1, []), (2, [])])):
        found = embedding_components(spark, store(spark, tmp_path / name, rows))
        assert found.columns == columns and found.count() == 0
    found = embedding_components(spark, store(spark, tmp_path / "huge", [(1, [3e38, 0.0]), (2, [0.0, 1.0]), (3, [1.0])]))
    assert {(r.vec_id, r.deviation) for r in found.collect()} == {(1, None), (2, None), (3, None)}
