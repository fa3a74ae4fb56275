"""Whitening against NumPy's own eigenvectors, and FEAST on awkward spectra."""

from __future__ import annotations

import numpy as np
import pytest

from panelkit.llm import whitening


def with_spectrum(values, seed=0):
    q = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    a = (q * np.array(values, dtype=float)) @ q.T
    return (a + a.T) / 2


@pytest.mark.parametrize("values", [
    np.random.default_rng(3).exponential(1, 64), 2.0 ** -np.arange(50), np.repeat([9.0, 4.0, 1.0], 10), np.r_[np.ones(30), np.zeros(10)],
    [5.0, 1.0, 1e-3, 0.0, 0.0], [3.0], np.r_[np.linspace(1, 1 + 1e-7, 12), np.zeros(5)]])
def test_leading_components(spark, values):
    a = with_spectrum(values)
    found, axes = whitening.leading_components(spark, a, 16)
    true = np.sort(values)[::-1][:16]
    true = true[true > whitening.LEAST_VARIANCE * true[0]]
    assert np.allclose(found, true, rtol=0, atol=1e-13 * true[0] * len(a))
    assert np.abs(axes.T @ axes - np.eye(len(found))).max() < 1e-12
    assert np.abs(a @ axes - axes * found).max() < 1e-12 * true[0] * len(a)


def test_counts_of_pivots():
    a = with_spectrum([4, 3, 3, 1, 0, -2])
    bands = whitening.tridiagonal(a)
    assert [whitening.count_above(bands, s) for s in (-3, -1, 0.5, 2, 3.5, 5)] == [6, 5, 4, 3, 1, 0]


def test_whitened_vectors(spark):
    draw = np.random.default_rng(8)
    x = np.floor(draw.standard_normal((300, 7)) * 50 @ draw.standard_normal((7, 7))).astype(int) + 1_000_000
    rows = [(k, v.tolist(), 5.0) for k, v in enumerate(x)] + [(900, x[0].tolist(), None), (None, x[1].tolist(), None), (901, None, None), (902, [1, None, 3, 4, 5, 6, 7], None), (903, [1, 2], None), (904, [], None)]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, vector array<long>, whitened double"), 5).toPandas()
    n, sums = len(x), x.sum(axis=0)
    covariance = (x - sums / n).T @ (x - sums / n) / n
    values, axes = np.linalg.eigh(covariance)
    assert len(got) == 302 * 5 and (got.n == n).all() and got.identity_error.max() < 1e-10
    assert set(got[got.vec_id == 900].whitened) == set(got[got.vec_id == 0].whitened)
    mine = got[got.vec_id < 300].sort_values(["vec_id", "component"])
    assert (mine.deviation.to_numpy()[::5] == ((n * x - sums) ** 2).sum(axis=1)).all()
    assert np.allclose(mine.explained.to_numpy()[:5], values[::-1][:5] / values.sum())
    true = (x - sums / n) @ axes[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    assert np.allclose(np.abs(mine.whitened.to_numpy().reshape(-1, 5)), np.abs(true), atol=1e-8)


def test_without_variance(spark):
    for rows in ([], [(1, [3, 4]), (2, [3, 4])], [(1, None)]):
        assert whitening.whiten(spark.createDataFrame(rows, "vec_id long, vector array<long>")).count() == 0
