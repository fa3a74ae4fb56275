"""Relations of pairs against brute force, and coverage against counts of the tables."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from conftest import duck_for, scale_dir
from panelkit.operators.relations import CELLS, hexagon_counts, nearest_centres, pair_sums
from panelkit.plans import coverage


def nearest(u, v):
    """Every centre around, in exact fractions."""
    u, v = Fraction(round(u * 10**9), 10**9), Fraction(round(v * 10**9), 10**9)
    around = [(Fraction(2 * (int(u) + i) + h, 2), Fraction(2 * (int(v) + j) + h, 2)) for i in range(-2, 3) for j in range(-2, 3) for h in (0, 1)]
    return min(around, key=lambda c: ((u - c[0]) ** 2 + 3 * (v - c[1]) ** 2, c))


def test_nearest_centres_and_ties():
    draw = np.random.default_rng(0)
    u = np.concatenate([draw.uniform(0, 60, 300), [0, 0.5, 0.5, 1, 0.25, 0.75, 0, 59.5, 1.5]])
    v = np.concatenate([draw.uniform(0, 35, 300), [0, 0, 0.5, 0.5, 0.25, 0.25, 0.5, 3, 7 / 6]])
    a, b = nearest_centres(u, v)
    assert [(x / 2, y / 2) for x, y in zip(a, b, strict=True)] == [tuple(map(float, nearest(*p))) for p in zip(u, v, strict=True)]


def test_pairs(spark):
    draw = np.random.default_rng(1)
    x = draw.normal(size=(500, 3)) * [1, 1e-3, 0] + [0, 1000, 7]
    y = np.column_stack([x[:, 0] * 2 + draw.normal(size=500), draw.integers(0, 5, 500)])
    x[draw.random(x.shape) < 0.2], y[draw.random(y.shape) < 0.1] = np.nan, np.nan
    rows = [tuple(None if np.isnan(v) else float(v) for v in r) for r in np.column_stack([x, y])]
    df = spark.createDataFrame(rows, "a double, b double, c double, s double, t double").repartition(4)
    sums = {(r.feature, r.target): r for r in pair_sums(df, ["a", "b", "c"], ["s", "t"]).collect()}
    cells = hexagon_counts(df, ["a", "b", "c"], ["s", "t"]).collect()
    for i, f in enumerate("abc"):
        for k, t in enumerate("st"):
            both = ~np.isnan(x[:, i]) & ~np.isnan(y[:, k])
            p, q, r = x[both, i], y[both, k], sums[f, t]
            assert r.n == len(p) and (r.mean_x, r.mean_y) == pytest.approx((p.mean(), q.mean()))
            if f == "c":
                assert r.r is None and r.slope is None
            else:
                assert r.r == pytest.approx(np.corrcoef(p, q)[0, 1]) and (r.slope, r.intercept) == pytest.approx(np.polyfit(p - p.mean(), q, 1) - [0, np.polyfit(p - p.mean(), q, 1)[0] * p.mean()], rel=1e-6)
            u = np.round(CELLS * (p - p.min()) / (np.ptp(p) or 1), 9)
            v = np.round(CELLS * (q - q.min()) / (np.sqrt(3) * np.ptp(q)), 9)
            want = Counter(tuple(map(float, nearest(*c))) for c in zip(u, v, strict=True))
            assert {(r.centre_u, r.centre_v): r.n for r in cells if (r.feature, r.target) == (f, t)} == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_coverage(spark, scale):
    data_dir = scale_dir(scale)
    rows = {r.ninsee: r for r in coverage.panel_coverage_audit(spark, data_dir).collect()}
    con = duck_for(data_dir)
    own = {c for (c,) in con.execute("SELECT DISTINCT trim(insee) FROM land_parcels").fetchall()}
    parents = dict(con.execute("SELECT child_insee, parent_insee FROM district_parents").fetchall())
    assert {c for (c,) in con.execute("SELECT DISTINCT trim(insee) FROM commune_outlines").fetchall()} <= set(rows)
    for c, r in rows.items():
        assert r.land == ("own" if c in own else "parent" if parents.get(c) in own else "none")
        assert max(r.n_no2, r.n_o3, r.n_pm10, r.n_panel_days) <= r.n_readings and r.n_panel_days <= r.n_weather_days
