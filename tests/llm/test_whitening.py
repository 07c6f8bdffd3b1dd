"""Whitening against numpy's own eigenvectors, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from cinelake.llm.spectrum import eigenvalues_above, leading_eigenvectors
from cinelake.llm.whitening import whiten, whole_vectors

SCHEMA = "vec_id long, embedding array<double>, n int"


@pytest.mark.parametrize("values", [[7, 4, 2, 1, 0.5], [5, 5, 5, 5, 1], [3, 2, 2, 1, 1], [1, 0, 0, 0], [2, 2, 0], [1 + 1e-9, 1, 1, 0.5], [0, 0]])
def test_leading_eigenvectors(values):
    turned, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))
    matrix = turned @ np.diag(np.array(values, dtype=float)) @ turned.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = leading_eigenvectors(matrix, 4)
    assert np.allclose(found, [v for v in values[:4] if v > 0], rtol=1e-12)
    assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-9)
    assert np.allclose(matrix @ vectors.T, vectors.T * found, atol=1e-12)


def test_counts_of_indefinite_matrices():
    rng = np.random.default_rng(2)
    for _ in range(200):
        size = rng.integers(1, 12)
        matrix = rng.integers(-2, 3, (size, size)).astype(float)
        matrix = matrix + matrix.T
        assert eigenvalues_above(matrix, 0.37) == (np.linalg.eigvalsh(matrix) > 0.37).sum()


def test_whitened_components_equal_an_eigendecomposition(spark):
    vectors = (np.random.default_rng(3).standard_normal((80, 6)) * [5, 3, 2, 1, 1, 0.1]).tolist()
    rows = [(k, v, 1) for k, v in enumerate(vectors + vectors[:1] * 30)]
    odd = [(900, None, 1), (901, [float("nan")] * 6, 1), (902, [None] * 6, 1), (903, [1.0], 1), (904, [], 1), (905, [float("inf")] * 6, 1)]
    found = whiten(whole_vectors(spark.createDataFrame(rows + odd, SCHEMA))).toPandas().sort_values(["id", "component"])
    x = np.floor(256 * np.array([v for _, v, _ in rows])).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, turned = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = (x - sums / n) @ turned[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    whitened = found["whitened"].to_numpy().reshape(-1, 4)
    assert sorted(set(found["id"])) == list(range(110)) and (found["n"] == n).all()
    assert np.allclose(whitened * np.sign((whitened * expected).sum(axis=0)), expected, atol=1e-9)
    assert np.allclose(found["explained"].to_numpy()[:4], values[::-1][:4] / values.sum())
    assert (found["deviation"].to_numpy()[::4] == ((n * x - sums) ** 2).sum(axis=1)).all() and found["identity_error"].max() < 1e-9


def test_vectors_without_variance_have_no_components(spark):
    for rows in ([], [(1, None, 1)], [(1, [1.0, 2.0], 1), (2, [1.0, 2.0], 1)]):
        assert whiten(whole_vectors(spark.createDataFrame(rows, SCHEMA))).count() == 0
