"""Profiles of wide tables agree with those of one row per value, without making such rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from panelkit.operators.profile import column_summary, fixed_histogram, stack

COLUMNS = ["spread", "close", "signs", "same", "gaps", "none", "odd"]


@pytest.fixture(scope="module")
def table(spark):
    r = np.random.default_rng(3)
    n = 400
    rows = [
        (float(r.lognormal(0, 4)), 1e6 + float(r.integers(0, 90)) / 8, float(r.normal()), 7.0, float(i) if i % 3 else None, None, [0.0, -0.0, float("nan"), -5.0][i % 4])
        for i in range(n)
    ]
    return spark.createDataFrame(rows, ", ".join(f"{c} double" for c in COLUMNS)).repartition(5).checkpoint()


def _same(a, b):
    return len(a) == len(b) and all(x == y or (isinstance(x, float) and isinstance(y, float) and (math.isnan(x) and math.isnan(y) or math.isclose(x, y, rel_tol=1e-9))) for r, s in zip(a, b) for x, y in zip(r, s, strict=True))


def test_wide_summary_and_histogram_equal_the_long_ones(table):
    long = stack(table, COLUMNS)
    summary = column_summary(table, columns=COLUMNS).orderBy("variable").collect()
    for own, other in zip(summary, column_summary(long).orderBy("variable").collect(), strict=True):
        assert _same([own], [other]), (own, other)
    ends = {r.variable: (r.min, r.max) for r in summary if r.n}
    for own, other in zip(fixed_histogram(table, 30, columns=ends).orderBy("variable", "bin").collect(), fixed_histogram(long, 30).orderBy("variable", "bin").collect(), strict=True):
        assert _same([own], [other]), (own, other)


def test_wide_profiles_make_no_row_for_each_value(table):
    for profile in (column_summary(table, columns=COLUMNS), fixed_histogram(table, columns={"signs": (-4.0, 4.0)})):
        assert "Generate inline" not in profile._jdf.queryExecution().toString()
