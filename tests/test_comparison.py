"""Linear algebra, diagnostic panels and the model comparison against direct computation."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from panelkit.operators.timeseries import _best_weights, smooth_fitted


@pytest.fixture(scope="module")
def table(spark):
    draw = np.random.default_rng(3)
    x = draw.normal(size=(600, 4)) * [1, 50, 1e-3, 1] + [0, 3000, 0, 1]
    x = np.column_stack([x, x[:, 0] + x[:, 3], np.ones(600)])  # dependent and constant columns
    y = x[:, 0] * 2 - x[:, 1] / 40 + draw.normal(size=600)
    gaps = draw.random(600) < 0.2
    rows = [(int(k % 3) if k % 7 else None, *map(float, r), None if g else float(t)) for k, (r, t, g) in enumerate(zip(x, y, gaps, strict=True))]
    used = ~gaps & (np.arange(600) % 7 != 0)
    return spark.createDataFrame(rows, "fold int, a double, b double, c double, d double, e double, f double, y double").repartition(6), x[used], y[used], (np.arange(600) % 3)[used]


def test_smoothing_with_fitted_weights(spark):
    x = np.cumsum(np.random.default_rng(1).normal(size=30)) + 9
    rows = [("a", dt.date(2017, 1, 1) + dt.timedelta(days=k), None if k == 4 else float(v), None) for k, v in enumerate(x)]
    got = smooth_fitted(spark.createDataFrame(rows, "ninsee string, date date, v double, w double"), "ninsee", "date", ["v", "w"], "at").orderBy("at").toPandas()
    series = np.array([[np.nan if r[2] is None else r[2] for r in rows]])
    a, level, want = _best_weights(series)[0][0], None, []
    for v in series[0]:
        want.append(level)
        if not np.isnan(v):
            level = v if level is None else a * v + (1 - a) * level
    assert got["at"].tolist() == list(range(1, 31)) and got["smoothed_w"].isna().all()
    for lag, name in enumerate(["smoothed_v", "smoothed_v_l2", "smoothed_v_l3"]):
        assert got[name].isna().sum() == lag + 1
        assert got[name].dropna().tolist() == pytest.approx(want[1 : 30 - lag])
