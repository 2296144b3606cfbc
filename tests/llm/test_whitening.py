"""Whitening against dense solutions of small invented tables."""

from __future__ import annotations

import numpy as np
import pytest

from cohortlens.llm.whitening import eigenvectors, fit_whitening, on_grid, with_whitened

RNG = np.random.default_rng(4)


@pytest.mark.parametrize(
    "values",
    [RNG.random(40), [3, 3 + 1e-9, 3 + 2e-9, 3 + 3e-9, 1, 1, 1, 0.5], [2, 1, 0, 0, 0], [5, 5 + 1e-13, 1], [7.0]],
    ids=["spread", "clustered", "flat", "nearly equal", "single"],
)
def test_eigenvectors_are_right_beyond_double_precision(values):
    values = np.sort(np.array(values, dtype=np.longdouble))[::-1]
    turned = np.linalg.qr(RNG.normal(size=(len(values),) * 2))[0].astype(np.longdouble)
    for _ in range(3):
        turned = turned @ (3 * np.eye(len(values)) - turned.T @ turned) / 2
    matrix = turned * values @ turned.T
    found, vectors = eigenvectors((matrix + matrix.T) / 2)
    assert np.abs(found - values).max() < 1e-17 * 10
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-16
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-15


def table(spark, vectors):
    rows = [(k, v, "kept") for k, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, x string")


def test_whitened_vectors_equal_a_dense_solution(spark):
    drawn = (RNG.normal(size=(300, 6)) @ RNG.normal(size=(6, 6))).astype(np.float32).tolist()
    odd = [None, [], [1.0] * 5, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] + [0.0] * 5, [float("inf")] + [0.0] * 5, [1e30] * 6]
    vectors = table(spark, drawn + odd + drawn[:1] * 200)
    placed = on_grid(vectors, "embedding", col="steps")
    fitted = fit_whitening(placed, "steps", max_components=4)
    rows = with_whitened(placed, fitted, "steps").collect()
    assert sorted(r.vec_id for r in rows) == [*range(300), *range(307, 507)] and {r.x for r in rows} == {"kept"}

    x = np.floor(64 * np.array([drawn[r.vec_id if r.vec_id < 300 else 0] for r in rows])).astype(np.int64) + 1_000_000
    distinct = np.unique(x, axis=0)
    assert fitted.n == len(distinct) and fitted.sums == distinct.sum(axis=0).tolist()
    values, axes = np.linalg.eigh(np.cov(distinct.T.astype(float), bias=True))
    expected = (x - distinct.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = np.array([r.whitened.components for r in rows])
    assert np.allclose(got * np.sign((got * expected).sum(axis=0)), expected, atol=1e-8)
    assert np.allclose(fitted.explained, values[::-1][:4] / values.sum())
    assert fitted.identity_error < 1e-9
    assert [r.whitened.deviation for r in rows] == ((len(distinct) * x - distinct.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_large_entries_keep_exact_sums(spark):
    placed = on_grid(table(spark, [[1e9, 0.0], [0.0, 1.0], [3e9, 1.0]]), "embedding")
    fitted = fit_whitening(placed)
    x = [[64 * 10**9 + 10**6, 10**6], [10**6, 10**6 + 64], [192 * 10**9 + 10**6, 10**6 + 64]]
    assert fitted.sums == [sum(c) for c in zip(*x)]
    assert [r.whitened.deviation for r in with_whitened(placed, fitted).orderBy("vec_id").collect()] == [None] * 3


def test_components_without_variance_are_null(spark):
    placed = on_grid(table(spark, [[1.0, 2.0]] * 3), "embedding")
    fitted = fit_whitening(placed)
    assert fitted.n == 1 and fitted.identity_error is None
    assert [tuple(r.whitened) for r in with_whitened(placed, fitted).collect()] == [(0, [None, None])] * 3
    assert fit_whitening(on_grid(table(spark, [None, []]), "embedding")) is None
