"""Whitening against NumPy's eigendecomposition of exactly computed covariances."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest

from routewatch.llm import whitening


def _expected(vectors):
    """n, sums, covariance (exact fractions, then doubles) of the distinct grid vectors."""
    grid = sorted({tuple(math.floor(64 * float(c)) + 1_000_000 for c in v) for v in vectors})
    n, dims = len(grid), len(grid[0])
    sums = [sum(x[i] for x in grid) for i in range(dims)]
    centred = [[Fraction(x[i] * n - sums[i], n) for i in range(dims)] for x in grid]
    return n, sums, np.array([[float(sum(c[i] * c[j] for c in centred) / n) for j in range(dims)] for i in range(dims)])


def _frame(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, component string")


def test_equals_eigendecomposition(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 6)) * [3, 2, 1, .5, .2, .1] @ rng.normal(size=(6, 6))
    vectors = np.vstack([base, base[:20], base[:1].repeat(30, 0)]).astype(np.float32).tolist()
    odd = [None, [1.0, None, 1.0, 1.0, 1.0, 1.0], [math.nan] * 6, [math.inf] + [0.0] * 5, [], [1.0, 2.0]]
    rows = [(i, v, "clash") for i, v in enumerate(vectors + odd)] + [(None, vectors[0], None), (0, vectors[0], "repeated")]
    found = whitening.whiten(_frame(spark, rows)).toPandas()
    n, sums, covariance = _expected(vectors)
    values, components = np.linalg.eigh(covariance)
    values, components = values[::-1], components[:, ::-1]
    assert len(found) == 6 * (len(vectors) + 2)
    assert set(found["n"]) == {n} and set(found["identity_error"]).pop() < 1e-9
    signs = {}
    for row in found.dropna(subset=["vec_id"]).itertuples():
        x = [math.floor(64 * c) + 1_000_000 for c in vectors[int(row.vec_id)]]
        assert row.deviation == sum((n * a - s) ** 2 for a, s in zip(x, sums))
        k = row.component - 1
        assert row.explained == pytest.approx(values[k] / values.sum(), rel=1e-9)
        w = np.array([float(Fraction(a * n - s, n)) for a, s in zip(x, sums)]) @ components[:, k] / math.sqrt(values[k])
        if abs(w) > 1e-3:
            assert signs.setdefault(k, np.sign(w * row.whitened)) == np.sign(w * row.whitened)
        assert abs(row.whitened) == pytest.approx(abs(w), abs=1e-7)


def test_dimensions_without_variance_have_no_component(spark):
    rows = [(i, [float(i), 2.0 * i, 5.0], "") for i in range(8)]
    found = whitening.whiten(_frame(spark, rows)).toPandas()
    assert set(found["component"]) == {1} and found["explained"].iloc[0] == pytest.approx(1.0)


@pytest.mark.parametrize("rows", [[], [(1, None, "")], [(1, [0.5, 1.0], ""), (2, [0.5, 1.0], "")]])
def test_nothing_to_whiten(spark, rows):
    assert whitening.whiten(_frame(spark, rows)).collect() == []


def test_products_are_exact_for_large_steps():
    d = np.array([[2 ** 30, 3], [2 ** 30 + 1, -5]])
    assert whitening.products(d).tolist() == [2 ** 60 + (2 ** 30 + 1) ** 2, 3 * 2 ** 30 - 5 * (2 ** 30 + 1), 34]


def test_jacobi_keeps_small_eigenvalues():
    rng = np.random.default_rng(1)
    basis = np.linalg.qr(rng.normal(size=(9, 9)))[0]
    values = 10.0 ** -np.arange(9)
    rotated = whitening.orthogonal_columns(whitening.pivoted_cholesky(basis * values @ basis.T))
    assert np.sort((rotated ** 2).sum(0))[::-1] == pytest.approx(values, rel=1e-6)


def test_deviation_beyond_a_long_is_null():
    model = whitening.Whitener(10 ** 9, np.array([10 ** 15], object), np.ones(1), np.ones((1, 1)), 1.0)
    assert model.deviations(np.array([[1_000_001], [1_000_000 + 10 ** 4]])) == [10 ** 18, None]
