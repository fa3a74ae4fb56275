"""Model operators on small rows built here: planted signals and brute-force checks."""

from __future__ import annotations

import pathlib

import numpy as np
import pytest
from panelkit.operators.encoding import target_encode_crossfit


def _planted(spark, n=400, seed=0, dup=True):
    rng = np.random.default_rng(seed)
    x1, x2 = rng.normal(size=n), rng.normal(size=n)
    y = 3 + 2 * x1 - 0.5 * x2 + 0.01 * rng.normal(size=n)
    rows = [(f"e{i % 40:02d}", float(a), float(b), float(a) if dup else 0.0, float(t)) for i, (a, b, t) in enumerate(zip(x1, x2, y))]
    return spark.createDataFrame(rows, "ninsee string, x1 double, x2 double, x1_copy double, y double"), x1, x2, y


def test_crossfit_encoding_uses_other_folds_only(spark):
    rows = [("a", 0, 1.0, "p"), ("a", 1, 3.0, "p"), ("b", 0, 5.0, "q"), ("b", 1, 7.0, "p"), ("a", 1, 2.0, "q"), ("c", 0, 4.0, "q")]
    df = spark.createDataFrame([(f"r{i}", *r) for i, r in enumerate(rows)], "rid string, cat string, fold int, y double, other string")
    out = {r["rid"]: r for r in target_encode_crossfit(df, ["rid"], "fold", ["cat", "other"], "y").collect()}
    for i, (cat, fold, _, _) in enumerate(rows):
        rest = [(c, y) for c, f, y, _ in rows if f != fold]
        ys = np.array([y for _, y in rest])
        m, v = ys.mean(), ys.var()
        mine = np.array([y for c, y in rest if c == cat])
        if len(mine) == 0:
            want = m
        else:
            nc, mc, vc = len(mine), mine.mean(), mine.var()
            w = 1.0 if nc * v + vc == 0 else nc * v / (nc * v + vc)
            want = w * mc + (1 - w) * m
        assert out[f"r{i}"]["cat_te"] == pytest.approx(want)
