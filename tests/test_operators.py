"""Worked cases on small rows built here, compared with hand or NumPy calculations."""

from __future__ import annotations

import contextlib
import csv
import datetime as dt
import io
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelkit.functions.power import yeo_johnson
from panelkit.functions.text import parse_dmy_date
from panelkit.operators.encoding import replace_rare_values, target_encoding_table
from panelkit.operators.geo import polygon_centroids
from panelkit.operators.ordering import exact_quantiles, with_global_position
from panelkit.operators.sampling import group_kfold, group_split, sample_n
from panelkit.operators.timeseries import _best_weights, _grid_sse, fit_smoothing_weights, smooth_and_lag
from panelkit.operators.transforms import fit_yeo_johnson
from panelkit.sources.indicators import parse_exports
from panelkit.sources.pollutants import clean_readings, merge_readings, quarantine_rows

D0 = dt.date(2017, 1, 1)


def _days(n):
    return [D0 + dt.timedelta(days=i) for i in range(n)]


def test_all_smoothed_columns_grow_one_array(spark):
    df = spark.createDataFrame([("a", d, 1.0, 2.0, None) for d in _days(3)], "ninsee string, date date, u double, v double, w double")
    plan = smooth_and_lag(df, "ninsee", "date", ["u", "v", "w"], lags=(1,), gaps="carry")._jdf.queryExecution().analyzed().toString()
    assert plan.count("aggregate(_series_rows") == 1


def test_smoothing_and_lags_worked_case(spark):
    xs = [10.0, 20.0, 14.0, 18.0, 16.0]
    rows = [("a", d, x) for d, x in zip(_days(5), xs)]
    # A second entity whose series has a gap: its smoothed values are all null.
    rows += [("b", d, x) for d, x in zip(_days(4), [1.0, None, 3.0, 4.0])]
    df = spark.createDataFrame(rows, "ninsee string, date date, v double")
    out = smooth_and_lag(df, "ninsee", "date", ["v"], alpha=0.5, lags=(1, 2)).orderBy("ninsee", "date").collect()
    a = [r for r in out if r["ninsee"] == "a"]
    assert [r["smoothed_v"] for r in a] == [None, 10.0, 15.0, 14.5, 16.25]
    kept = [(r["smoothed_v"], r["smoothed_v_l2"], r["smoothed_v_l3"]) for r in a if r["smoothed_v_l3"] is not None]
    assert kept == [(14.5, 15.0, 10.0), (16.25, 14.5, 15.0)]
    assert all(r["smoothed_v"] is None for r in out if r["ninsee"] == "b")


def test_smoothing_does_not_look_ahead(spark):
    base = [("a", d, float(i * 3 % 7)) for i, d in enumerate(_days(12))]
    changed = base[:-1] + [("a", base[-1][1], 99.0)]
    f = lambda rows: [r["smoothed_v"] for r in smooth_and_lag(spark.createDataFrame(rows, "ninsee string, date date, v double"), "ninsee", "date", ["v"]).orderBy("date").collect()]
    assert f(base)[:-1] == f(changed)[:-1]


def test_fitted_weight_matches_brute_force(spark):
    assert _grid_sse(np.array([[10, 20, 14, 18, 16.0]]), np.array([[0.5]]))[0, 0] == pytest.approx(113.3125)
    rng = np.random.default_rng(3)
    x = np.cumsum(rng.normal(size=(4, 60)), axis=1)
    a, e = _best_weights(x)
    fine = np.tile(np.linspace(0, 1, 100001), (4, 1))
    brute = _grid_sse(x, fine).min(axis=1)
    assert np.all(e <= brute * (1 + 1e-6) + 1e-9)
    rows = [("c", d, 1.0 + (i % 3)) for i, d in enumerate(_days(2))]
    rows += [("d", d, float(v)) for d, v in zip(_days(6), x[0, :6])]
    res = {r["ninsee"]: r for r in fit_smoothing_weights(spark.createDataFrame(rows, "ninsee string, date date, v double"), "ninsee", "date", ["v"]).collect()}
    assert res["c"]["alpha"] is None and res["c"]["n"] == 2
    assert res["d"]["sse"] == pytest.approx(_best_weights(x[:1, :6])[1][0])


def test_global_position_is_partition_independent(spark):
    df = spark.range(0, 500).select(F.col("id"), ((F.col("id") * 7919) % 97).cast("double").alias("v"))
    a = with_global_position(df.repartition(7), ["v", "id"], sums=["v"]).orderBy("position").collect()
    b = with_global_position(df.repartition(3), ["v", "id"], sums=["v"]).orderBy("position").collect()
    assert [r["id"] for r in a] == [r["id"] for r in b]
    vals = sorted((r["v"], r["id"]) for r in df.collect())
    assert [r["id"] for r in a] == [i for _, i in vals]
    assert a[-1]["cum_v"] == pytest.approx(sum(v for v, _ in vals))


def test_global_position_leaves_no_count_to_later_readers(spark):
    numbered = with_global_position(spark.range(0, 50).repartition(5), ["id"], sums=["id"])
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        numbered.explain()
    assert "Exchange" not in plan.getvalue() and "Join" not in plan.getvalue()
    assert [r.cum_id for r in numbered.orderBy("position").collect()] == [k * (k + 1) / 2 for k in range(50)]
    assert with_global_position(spark.range(0), ["id"], sums=["id"]).collect() == []


def test_yeo_johnson_values_and_fit(spark):
    df = spark.createDataFrame([(-3.0,), (0.0,), (3.0,)], "x double")
    for lam, want in [(0.0, [-7.5, 0.0, 1.386294]), (0.5, [-4.666667, 0.0, 2.0]), (2.0, [-1.386294, 0.0, 7.5])]:
        got = [r[0] for r in df.select(yeo_johnson("x", lam)).collect()]
        assert got == pytest.approx(want, abs=1e-6)
    rng = np.random.default_rng(0)
    vals = np.exp(rng.normal(size=40))
    fit = fit_yeo_johnson(spark.createDataFrame([(float(v), 1.0) for v in vals], "a double, b double"), ["a", "b"]).collect()
    res = {r["column_name"]: r for r in fit}
    assert res["b"]["lambda"] is None

    def ll(lam):
        psi = np.where(vals >= 0, (np.power(vals + 1, lam) - 1) / lam if lam != 0 else np.log1p(vals), 0)
        return -len(vals) / 2 * np.log(psi.var()) + (lam - 1) * np.sum(np.log1p(vals))

    brute = max(ll(v) for v in np.linspace(-5, 5, 20001) if abs(v) > 1e-9)
    assert res["a"]["loglik"] >= brute - 1e-6


def test_rare_values_and_target_encoding(spark):
    df = spark.createDataFrame([(str(i), float(v)) for i, v in enumerate([1, 1, 3, 3, 9])], "k string, x double")
    out = sorted(r["x_replaced"] for r in replace_rare_values(df, "x", 2).collect())
    assert out == [1.0, 1.0, 2.0, 3.0, 3.0]
    te = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 5.0), ("b", 7.0)], "c string, y double")
    enc = {r["c"]: r["encoding"] for r in target_encoding_table(te, "c", "y").collect()}
    assert enc["a"] == pytest.approx(2.181818, abs=1e-6) and enc["b"] == pytest.approx(5.818182, abs=1e-6)
    assert enc[None] == pytest.approx(4.0)


def test_splits_and_folds(spark):
    ents = spark.createDataFrame([(f"{i:05d}",) for i in range(1029)], "ninsee string")
    folds = group_kfold(ents, "ninsee", 5, 42)
    sizes = sorted(((r["fold"], r["count"]) for r in folds.groupBy("fold").count().collect()))
    assert [s for _, s in sizes] == [206, 206, 206, 206, 205]
    again = {r["ninsee"]: r["fold"] for r in group_kfold(ents.repartition(5), "ninsee", 5, 42).collect()}
    assert again == {r["ninsee"]: r["fold"] for r in folds.collect()}
    split = group_split(ents, "ninsee", 0.8, 123)
    assert split.filter("split = 'train'").count() == round(0.8 * 1029)
    s = sample_n(ents, ["ninsee"], 100, 42)
    assert s.count() == 100 and sorted(r[0] for r in s.collect()) == sorted(r[0] for r in sample_n(ents.repartition(3), ["ninsee"], 100, 42).collect())


def test_centroid_of_l_shape(spark):
    ring = [(0, 0), (4, 0), (4, 1), (1, 1), (1, 3), (0, 3)]
    pts = [{"x": float(x), "y": float(y)} for x, y in ring]
    rev = list(reversed(pts)) + [list(reversed(pts))[0]]
    df = spark.createDataFrame(
        [("open", [pts]), ("closed_reversed", [rev]), ("flat", [[{"x": 0.0, "y": 0.0}, {"x": 1.0, "y": 0.0}, {"x": 0.0, "y": 0.0}]])],
        "insee string, rings array<array<struct<x:double,y:double>>>",
    )
    res = {r["insee"]: r for r in polygon_centroids(df, "insee").collect()}
    for k in ("open", "closed_reversed"):
        assert res[k]["area_m2"] == pytest.approx(6.0) and res[k]["x"] == pytest.approx(1.5) and res[k]["y"] == pytest.approx(1.0)
    assert res["flat"]["x"] is None


def test_date_parsing(spark):
    df = spark.createDataFrame([("1/2/2017",), ("01/02/2017",), ("31/02/2017",), ("2017-02-01",), ("",), ("1/2/17",)], "s string")
    got = [r[0] for r in df.select(parse_dmy_date("s")).collect()]
    assert got == [dt.date(2017, 2, 1), dt.date(2017, 2, 1), None, None, None, None]


def test_readings_are_order_and_repeat_independent(spark):
    ts = lambda h: dt.datetime(2017, 1, 2, h, tzinfo=dt.timezone.utc)
    rows = [
        ("1/1/2017", " 10001", 5.0, 1.0, 1.0, ts(1)),
        ("01/01/2017", "10001 ", 7.0, 1.0, 1.0, ts(5)),
        ("01/01/2017", "10001 ", 7.0, 1.0, 1.0, ts(5)),
        ("1/1/2017", "10001", 6.0, None, 1.0, ts(5)),
        ("1/1/2017", "75", 1.0, 1.0, 1.0, ts(1)),
        ("31/02/2017", "10001", 1.0, 1.0, 1.0, ts(1)),
        ("1/1/2017", "  ", 1.0, 1.0, 1.0, ts(1)),
        ("2/1/2017", "10001", float("nan"), 2.0, 2.0, ts(3)),
    ]
    schema = "date string, ninsee string, no2 double, o3 double, pm10 double, received_at timestamp"
    raw = spark.createDataFrame(rows, schema)
    clean = {(r["ninsee"], r["date"]): r for r in clean_readings(raw).collect()}
    assert clean[("10001", D0)]["no2"] == 7.0 and clean[("10001", D0)]["n_versions"] == 3
    assert clean[("10001", D0 + dt.timedelta(days=1))]["no2"] is None
    reasons = sorted(r["reason"] for r in quarantine_rows(raw).collect())
    assert reasons == ["bad_date", "empty_code", "rollup_code"]
    shuffled = spark.createDataFrame(list(reversed(rows)) + rows[:2], schema)
    assert sorted(map(tuple, clean_readings(shuffled).drop("n_versions").collect())) == sorted(map(tuple, clean_readings(raw).drop("n_versions").collect()))
    cur = clean_readings(raw.limit(0)).drop("n_versions")
    inc = clean_readings(raw).drop("n_versions")
    once = merge_readings(cur, inc)
    twice = merge_readings(once, inc)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_indicator_parsing_matches_csv_module(spark):
    # Made-up export text for the test: a quoted header spanning two lines,
    # a quoted name holding a semicolon, doubled quotes and the null tokens.
    text = [
        "Export test", "Source : test", "Millésime 2017;;",
        'Code;Libellé;Pop. 0-14 ans;"Densité de population', '(hab/km²)";Autre colonne',
        '10001;"Ville; ancienne";1234;12,5;s',
        '10002;"Dit ""le bourg""";N/A - division par 0;7;3,25',
        " 10003 ;Trois;;nd;abc",
        "",
    ]
    lines = spark.createDataFrame([("demo_kind_000.csv", i + 1, t) for i, t in enumerate(text)], "export_name string, line_no bigint, line string")
    cw = spark.createDataFrame(
        [("Code", "ninsee", "demo_kind"), ("Libellé", "Drop", "demo_kind"), ("Pop. 0-14 ans  ", "Pop_0_14", "demo_kind"), ("Densité de population\n(hab/km²)", "Pop_Density", "demo_kind")],
        "variable string, clean_names string, export_name string",
    )
    got = sorted((r["ninsee"], r["variable"], r["value"]) for r in parse_exports(lines, cw).collect())
    recs = list(csv.reader(io.StringIO("\n".join(text[3:])), delimiter=";", quotechar='"'))
    header = recs[0]
    names = {"Code": "ninsee", "Libellé": "Drop", "Pop. 0-14 ans": "Pop_0_14", "Densité de population\n(hab/km²)": "Pop_Density"}
    want = []
    for rec in recs[1:]:
        if not rec:
            continue
        code = rec[0].strip()
        for h, v in zip(header, rec):
            name = names.get(h, h)
            if name in ("ninsee", "Drop"):
                continue
            t = v.strip()
            val = None
            if t not in ("", "N/A - résultat non disponible", "N/A - division par 0", "s", "nd"):
                try:
                    val = float(t.replace(",", "."))
                except ValueError:
                    val = None
            want.append((code, name, val))
    assert got == sorted(want)


def test_gap_carrying_smoothing(spark):
    xs = [10.0, None, 14.0, 18.0]
    df = spark.createDataFrame([("a", d, x) for d, x in zip(_days(4), xs)], "ninsee string, date date, v double")
    out = [r["smoothed_v"] for r in smooth_and_lag(df, "ninsee", "date", ["v"], alpha=0.5, gaps="carry").orderBy("date").collect()]
    # s2 = 10; a missing x2 keeps s3 = 10; s4 = 0.5 * 14 + 0.5 * 10.
    assert out == [None, 10.0, 10.0, 12.0]


def test_kernel_density_against_all_values(spark):
    from panelkit.operators.profile import kernel_density

    x = np.round(np.random.default_rng(5).normal(size=3000), 2)
    rows = [("v", float(v)) for v in x] + [("same", 4.0)] * 9 + [("one", 1.0), ("none", None)]
    q1, q3 = np.quantile(x, [0.25, 0.75])
    h = 1.2 * 0.9 * min(x.std(ddof=1), (q3 - q1) / 1.34) * len(x) ** -0.2
    grid = np.linspace(x.min() - 3 * h, x.max() + 3 * h, 64)
    want = np.exp(-0.5 * ((grid[:, None] - x) / h) ** 2).sum(axis=1) / (len(x) * h * math.sqrt(2 * math.pi))
    for partitions in (1, 5):
        got = kernel_density(spark.createDataFrame(rows, "variable string, value double").repartition(partitions), points=64).orderBy("point").collect()
        assert {r["variable"] for r in got} == {"v"}
        np.testing.assert_allclose([r["x"] for r in got], grid)
        np.testing.assert_allclose([r["density"] for r in got], want, rtol=1e-9)


def test_quantiles_of_a_value_that_most_rows_share(spark):
    x = np.r_[np.zeros(990), np.arange(1.0, 11.0)]
    long = spark.createDataFrame([("hot", float(v)) for v in x] + [("two", 1.0), ("two", 2.0)], "g string, v double")
    got = {(r["g"], r["prob"]): r["quantile"] for r in exact_quantiles(long, "g", "v", [0.0, 0.5, 0.9905, 1.0]).collect()}
    for p in (0.0, 0.5, 0.9905, 1.0):
        assert got["hot", p] == pytest.approx(np.quantile(x, p))
        assert got["two", p] == pytest.approx(1 + p)
