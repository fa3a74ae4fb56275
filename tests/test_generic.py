"""Generic column, join, reshape and text I/O operators on small built rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import types as T

from panelkit.operators import columns as C
from panelkit.operators import joins as J
from panelkit.operators import reshape as R
from panelkit.session import RunFolder
from panelkit.sources import io


def test_select_rename_and_normalise(spark):
    df = spark.createDataFrame([(1, "a", 2.0, 3.0)], "k int, `Name X` string, v1 double, v2 double")
    assert C.select_columns(df, ranges=[("v1", "v2")], front=["k"]).columns == ["k", "v1", "v2"]
    assert C.select_columns(df, of_type=T.DoubleType).columns == ["v1", "v2"]
    assert C.select_columns(df, keep=["k", "missing"], if_present=True).columns == ["k"]
    assert C.normalize_column_names(df, ["Name X"], prefix="p_").columns[1] == "p_name_x"
    clash = spark.createDataFrame([(1, 2)], "`A B` int, `a_b` int")
    with pytest.raises(ValueError):
        C.normalize_column_names(clash)
    cw = spark.createDataFrame([("Name X ", "label"), ("v2", "Drop")], "variable string, clean_names string")
    assert C.rename_from_crosswalk(df, cw).columns == ["k", "label", "v1"]


def test_filters_and_nulls(spark):
    df = spark.createDataFrame([("75101", 1.0), (" 92004", None), ("13001", 3.0), (None, 4.0)], "code string, x double")
    assert {r[0] for r in C.filter_code_prefix(df, "code", ["75", "92"]).collect()} == {"75101", " 92004"}
    # NOT IN keeps the null key.
    assert C.filter_values(df, "code", ["13001"], exclude=True).count() == 3
    assert C.filter_complete(df, ["code", "x"]).count() == 2
    assert C.filter_any_null(df).count() == 2
    empty = spark.createDataFrame([(1, None), (2, None)], "a int, b double")
    assert C.drop_empty_columns(empty).columns == ["a"]
    assert C.cast_columns(spark.createDataFrame([("1,5",), ("x",)], "s string"), ["s"], "double").collect()[1][0] is None
    filled = C.fill_constant(df, ["x"], 777.0)
    assert filled.filter("x = 777").count() == 1
    assert C.null_if(filled, ["x"], 777.0).filter("x is null").count() == 1
    masked = C.flag_and_mask(df, "x", "gap", ["code"])
    assert masked.filter("gap = 1 and code is null").count() == 1
    summed = C.row_sum(spark.createDataFrame([(1.0, None)], "a double, b double"), {"t": ["a", "b"], "u": ["a", "b"]}, skip_nulls=True)
    assert summed.first()["t"] == 1.0
    pts = C.split_point_text(spark.createDataFrame([("c(2.35, 48.85)",)], "g string"), "g").first()
    assert (pts["Lon"], pts["Lat"]) == (2.35, 48.85)
    assert C.round_columns(spark.createDataFrame([(0.25,), (0.35,)], "v double"), ["v"], 1).collect()[0][0] == 0.2


def test_joins(spark):
    base = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    dim = spark.createDataFrame([("a", "x", 10)], "k string, label string, v int")
    out = J.left_join_dimensions(base, [dim], "k")
    assert set(out.columns) == {"k", "v.x", "label", "v.y"} and out.count() == 2
    assert J.anti_join(base, dim, "k").collect()[0]["k"] == "b"
    assert J.semi_join(base, dim.select("k"), "k").count() == 1
    keys = spark.createDataFrame([("a",), ("z",)], "code string")
    rj = J.right_join_keys(base, keys, "k", "code")
    assert sorted(r["k"] for r in rj.collect()) == ["a", "z"]
    full = J.full_join_all([base, dim.select("k", "label")])
    assert full.count() == 2
    parents = spark.createDataFrame([(f"c{i}", "p") for i in range(20)], "child string, parent string")
    vals = spark.createDataFrame([("p", 2000.0, 8.0)], "key string, pop double, rate double")
    kid = J.inherit_wide(vals, parents, "key", "child", "parent", ["pop", "rate"], ["pop"]).filter("key = 'c3'").first()
    assert (kid["pop"], kid["rate"]) == (100.0, 8.0)


def test_reshape(spark):
    rows = [("a", "res", 1, 2.0), ("a", "res", None, None), ("a", "ind", None, None), ("b", "res", 3, 1.0)]
    df = spark.createDataFrame(rows, "k string, sector string, sites bigint, conso double")
    s = {r["k"]: r for r in R.group_sum(df, ["k"], ["sites"]).collect()}
    assert s["a"]["sites"] == 1
    p = {r["k"]: r for r in R.pivot_with_totals(df, "k", "sector", ["sites", "conso"], ["res", "ind"]).collect()}
    # A sector present only with nulls gives 0; an absent one gives null.
    assert p["a"]["sites_ind"] == 0 and p["b"]["sites_ind"] is None and p["b"]["sites_total"] == 3
    heights = spark.createDataFrame([("a", 0.0), ("a", 10.0), ("a", 20.0)], "k string, h double")
    assert R.group_mean_ignoring(heights, ["k"], "h").first()["h"] == 15.0
    units = spark.createDataFrame([("a", 100.0, 10.0, 50.0), ("a", 100.0, 10.0, 50.0)], "k string, total double, area double, bur double")
    assert R.area_weighted_shares(units, "k", "area", "total", ["bur"]).first()["share_bur"] == pytest.approx(0.1)
    long = R.unpivot(spark.createDataFrame([(1, None, 2.0)], "id int, a double, b double"), ["id"], ["a", "b"])
    assert long.count() == 2
    twenty = spark.createDataFrame([(1.0 if i % 5 else None, 1.0 if i % 4 else None) for i in range(20)], "a double, b double")
    assert R.drop_sparse_columns(twenty, 0.2).columns == ["a"]
    tri = {r["column_name"]: r["label"] for r in R.triage_columns(spark.createDataFrame([(None if i < 3 else 1.0, 1.0) for i in range(20)], "a double, b double")).collect()}
    assert tri == {"a": "drop", "b": "complete"}
    assert R.flag_counts(spark.createDataFrame([(1,), (0,), (0,)], "f int"), "f").first()[0] == 1


def test_text_round_trips(spark):
    out = tempfile.mkdtemp(prefix="panelkit-io-")
    df = spark.createDataFrame([("a", 1.5, 2), ("b", None, 3)], "k string, x double, n int")
    io.write_csv(df, os.path.join(out, "plain"))
    back = io.scan_csv(spark, os.path.join(out, "plain"), schema="k string, x double, n int")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    io.write_csv_decimal_comma(df, os.path.join(out, "comma"))
    text = spark.read.csv(os.path.join(out, "comma"), header=True, sep=";")
    assert sorted(r["x"] for r in text.collect() if r["x"]) == ["1,5"]
    # A header field with a line break inside quotes, as delivered exports have.
    path = os.path.join(out, "multi.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('Code;"Densité\n(hab/km²)"\n 75056 ;12\n')
    multi = io.scan_delimited(spark, path)
    assert multi.count() == 1 and multi.first()[0] == "75056"
    arrays = spark.createDataFrame([("a", 0, 86400, 172800, [1.0, 2.0, 3.0])], "k string, s bigint, st bigint, e bigint, v array<double>")
    days = io.explode_daily_series(arrays, "k", "s", "st", "e", ["v"]).collect()
    assert [r["date"] for r in days] == [dt.date(1970, 1, 1), dt.date(1970, 1, 2)]
    codes = spark.createDataFrame([(f"{i:05d}", float(i)) for i in range(60)], "ninsee string, x double")
    run = RunFolder(spark, "batch_test")
    io.append_batches(codes, "ninsee", run, "batches", batch_size=25)
    io.append_batches(codes, "ninsee", run, "batches", batch_size=25, start_batch=1)
    stored = spark.read.parquet(run.table("batches"))
    assert stored.count() == 60 and stored.select("batch").distinct().count() == 3


def test_sorts_and_sets(spark):
    from panelkit.operators import sets as S

    df = spark.createDataFrame([("b", 2.0), ("a", None), ("c", 2.0), ("d", 5.0)], "k string, v double")
    assert [r["k"] for r in S.sort_rows(df, ["v", "k"], [True, False]).collect()] == ["d", "b", "c", "a"]
    assert [r["k"] for r in S.top_k(df, "v", 2, ["k"]).collect()] == ["d", "b"]
    extra = spark.createDataFrame([("e",)], "k string")
    assert S.union_by_name([df, extra]).count() == 5
    keys = df.select("k")
    train = spark.createDataFrame([("a",), ("b",)], "k string")
    test = S.except_keys(keys, train)
    assert sorted(r[0] for r in test.collect()) == ["c", "d"]
    assert S.intersect_keys(train, test).count() == 0
