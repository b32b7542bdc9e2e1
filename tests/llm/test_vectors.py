"""Whitening and hard negatives against numpy and brute force."""

import numpy as np
import pytest

from pesolens.llm import hard_negatives, singular, whitening


def shuffled(rng, values):
    """A square matrix with these singular values."""
    left, right = (np.linalg.qr(rng.normal(size=(len(values),) * 2))[0] for _ in range(2))
    return left @ np.diag(values) @ right


def test_singular_vectors_of_plain_close_repeated_and_missing_values():
    rng = np.random.default_rng(1)
    cases = [
        rng.normal(size=(20, 20)), np.eye(6), np.zeros((3, 3)), np.array([[2.0]]), rng.normal(size=(2, 5)),
        shuffled(rng, [5, 5, 5 + 1e-9, 3, 3, *[1.0] * 10]), shuffled(rng, [4, 2, 1, 0, 0]),
        np.diag(10.0 ** -np.arange(9)) @ np.triu(rng.normal(size=(9, 9))),
    ]
    for matrix in cases:
        squares, vectors = singular.right_singular(matrix, 16)
        expected = np.linalg.svd(matrix, compute_uv=False)
        expected = expected[expected > 1e-13 * max(expected[0], 1e-300)][:16]
        np.testing.assert_allclose(np.sqrt(squares)[: len(expected)], expected, rtol=1e-9)
        np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(squares)), atol=1e-12)
        np.testing.assert_allclose(matrix.T @ (matrix @ vectors), vectors * squares, atol=1e-11 * max(expected, default=1) ** 2)


def test_whitened_vectors_have_unit_covariance_far_from_the_origin(spark):
    rng = np.random.default_rng(2)
    x = np.floor(rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 50).astype(int) + 1_000_000
    rows = [(i, v.tolist(), "a") for i, v in enumerate([*x, *x[:40], *[x[0]] * 30])]
    odd = [(900, None, "b"), (901, [None] * 6, "b"), (902, [1, 2], "b"), (903, [], "b")]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>, row string")
    model, distinct = whitening.fit(table, "vector", components=4)
    fitted = np.unique(x, axis=0)
    assert model.count == len(fitted) and whitening.identity_error(distinct, model) < 1e-10
    centred = (fitted * len(fitted) - fitted.sum(axis=0)) / len(fitted)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(fitted))
    np.testing.assert_allclose(model.variances, values[::-1][:4], rtol=1e-9)
    assert model.total_variance == pytest.approx(values.sum())
    found = whitening.whiten(table, "vector", model).collect()
    assert sorted(r.vec_id for r in found) == list(range(370)) and {r.row for r in found} == {"a"}
    for r in found:
        away = np.array(r.vector) * len(fitted) - fitted.sum(axis=0)
        assert r.deviation == int((away**2).sum())
        expected = away / len(fitted) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
        np.testing.assert_allclose(np.abs(r.whitened), np.abs(expected), atol=1e-8)


@pytest.mark.parametrize("rows", [[], [(1, [3, 4]), (2, [3, 4])], [(1, None)]])
def test_vectors_without_variance_have_no_components(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    model, distinct = whitening.fit(table, "vector")
    assert not len(model.variances) and whitening.identity_error(distinct, model) == 0
    assert whitening.whiten(table, "vector", model).count() == 0


def brute_force(rows, anchors, k=5):
    found = set()
    for anchor, label, vector in anchors:
        scored = [(-int(np.dot(v, vector)), i, other) for i, other, v in rows if i != anchor]
        positives = sorted((s, i) for s, i, other in scored if other == label)[:k]
        for score, positive in positives:
            fits = [(s, i) for s, i, other in scored if other != label and 80 * -score <= 100 * -s <= 100 * -score]
            found |= {(anchor, positive, n, i, -score, -s) for n, (s, i) in enumerate(sorted(fits)[:k], 1)}
    return found


@pytest.mark.parametrize("block", [16, 10_000])
def test_hard_negatives_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "ANCHORS_TOGETHER", block // 2)
    rng = np.random.default_rng(3)
    vectors = rng.integers(-6, 9, size=(150, 4))
    vectors[20:50] = vectors[20]
    vectors[60] = 0
    rows = [(i, int(rng.integers(3)), v.tolist()) for i, v in enumerate(vectors)]
    odd = [(200, None, [1] * 4), (201, 1, None), (202, 1, [None] * 4), (203, 1, [5]), (None, 1, [1] * 4)]
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, vector array<long>")
    found = hard_negatives.mine(table.filter("vec_id % 10 = 0"), table)
    assert sorted(map(tuple, found.collect())) == sorted(brute_force(rows, rows[::10]))
    assert hard_negatives.mine(table.limit(0), table.limit(0)).count() == 0
