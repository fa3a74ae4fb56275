"""Forecasts and features while readings arrive late and get corrected."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from conftest import scale_dir
from panelkit.operators.replay import forecast_from_arrivals
from panelkit.operators.timeseries import _grid_sse, fit_smoothing_weights
from panelkit.plans import forecast, history
from panelkit.sources.tables import read_table

DAY, HOUR = dt.timedelta(days=1), dt.timedelta(hours=1)
START = dt.datetime(2017, 3, 1, tzinfo=dt.timezone.utc)


def replayed(rows, alpha):
    """Day by day from scratch: which rows had arrived, which of them count, then the level."""
    best = lambda known: max(known, key=lambda r: (r[2], r[3] is not None, r[3] or 0))
    out = {}
    for c, day in {(r[0], r[1]) for r in rows}:
        actual = best([r for r in rows if r[:2] == (c, day)])[3]
        if actual is None:
            continue
        morning = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
        values = []
        for earlier in sorted({r[1] for r in rows if r[0] == c and r[1] < day}):
            known = [r for r in rows if r[:2] == (c, earlier) and r[2] < morning]
            if known and best(known)[3] is not None:
                values.append((earlier, best(known)[3]))
        level = None
        for _, v in values:
            level = v if level is None else alpha * v + (1 - alpha) * level
        out[c, day] = (len(values), values[-1][0] if values else None, level, actual)
    return out


def test_forecasts_use_only_what_had_arrived(spark):
    draw, rows = random.Random(5), []
    for c in ("a", "b"):
        for k in range(25):
            for _ in range(draw.choice([0, 1, 1, 2, 3])):
                late = draw.choice([0, 1, 1, 2, 9]) * DAY + draw.choice([0, 0, 5]) * HOUR
                rows.append((c, (START + k * DAY).date(), START + k * DAY + late, draw.choice([None, 1.0, 5.0, 20.0, 33.0])))
    rows += rows[:9]
    got = forecast_from_arrivals(spark.createDataFrame(rows, "ninsee string, date date, received_at timestamp, no2 double"), "no2", 0.3).collect()
    want = replayed(rows, 0.3)
    assert {(r.ninsee, r.date) for r in got} == set(want)
    for r in got:
        n, last, level, actual = want[r.ninsee, r.date]
        assert (r.n_known, r.last_known, r.actual) == (n, last, actual)
        assert (r.predicted, r.abs_error) == (None, None) if n == 0 else (r.predicted == pytest.approx(level) and r.abs_error == pytest.approx(abs(actual - level)))


def test_weights_of_series_with_gaps(spark):
    x = [None, 10.0, None, 14.0, 18.0, 11.0, None, 16.0]
    rows = [("a", (START + k * DAY).date(), v, None) for k, v in enumerate(x)]
    got = {r.variable: r for r in fit_smoothing_weights(spark.createDataFrame(rows, "ninsee string, date date, v double, w double"), "ninsee", "date", ["v", "w"]).collect()}

    def squares(a):
        level, total = None, 0.0
        for v in x:
            if v is not None:
                total += 0 if level is None else (v - level) ** 2
                level = v if level is None else a * v + (1 - a) * level
        return total

    assert got["v"].n == 5 and got["v"].sse == pytest.approx(min(squares(a) for a in np.linspace(0, 1, 20001)), rel=1e-6)
    assert _grid_sse(np.array([x], dtype=float), np.array([[0.4]]))[0, 0] == pytest.approx(squares(0.4))
    assert (got["w"].n, got["w"].alpha, got["w"].sse) == (0, None, None)


def rows_of(df):
    return sorted(tuple(r) for r in df.select(*history.FEATURE_COLUMNS).collect())


@pytest.mark.parametrize("cutoff", [None, "2017-01-15 00:00:00", "1990-01-01 00:00:00"])
def test_refreshed_features_equal_new_ones(spark, cutoff):
    data_dir = scale_dir("sf0.001")
    want = sorted(tuple(r) for r in forecast.lag_smoothed_features(spark, data_dir).select(*history.FEATURE_COLUMNS).collect())
    assert rows_of(history.refresh_lagged_features(spark, data_dir, cutoff)) == want


def test_a_batch_replaces_only_its_communes(spark, tmp_path):
    raw = read_table(spark, scale_dir("sf0.001"), "pollutant_daily")
    some = raw.selectExpr("trim(ninsee) as ninsee").where("length(ninsee) = 5").distinct().orderBy("ninsee").first().ninsee
    late = raw.where(f"trim(ninsee) = '{some}'").limit(3)
    store = history.HistoryStore(spark, str(tmp_path / "store"))
    assert store.apply("one", raw.exceptAll(late)) and store.apply("two", late)
    now = store.features()
    assert {(r.ninsee == some, r.version) for r in now.select("ninsee", "version").distinct().collect()} == {(True, 2), (False, 1)}
    files, before = sorted(p for p in (tmp_path / "store").rglob("*")), rows_of(now)
    assert not store.apply("two", late) and sorted(p for p in (tmp_path / "store").rglob("*")) == files
    assert store.apply("again under another name", late) and rows_of(store.features()) == before
