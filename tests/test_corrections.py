"""Values that are checked against NumPy or by hand on small built rows."""

import numpy as np

from panelkit.functions.text import parse_decimal_comma, parse_dmy_date
from panelkit.plans import pipelines


def test_only_plain_decimals_are_numbers(spark):
    texts = ["12,50", " 3.5 ", "-4", ",5", "12d", "1,5f", "NaN", "Infinity", "", None, "1,2,3"]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string").select("k", parse_decimal_comma("t").alias("v")).orderBy("k").collect()
    assert [r["v"] for r in rows] == [12.5, 3.5, -4.0, 0.5] + [None] * 7


def test_dates_with_a_trailing_newline_are_invalid(spark):
    row = spark.createDataFrame([("5/3/2017", "5/3/2017\n")], "a string, b string").select(parse_dmy_date("a").alias("a"), parse_dmy_date("b").alias("b")).first()
    assert str(row["a"]) == "2017-03-05" and row["b"] is None


def test_children_share_whole_numbers_exactly(spark):
    static = spark.createDataFrame([("p", 5, 3), ("x", 8, 4)], "ninsee string, sites long, level int")
    parents = spark.createDataFrame([(f"c{k}", "p") for k in range(20)], "child_insee string, parent_insee string")
    rows = {r["ninsee"]: r for r in pipelines.repair_children(static, parents, ["sites"]).collect()}
    assert sum(rows[f"c{k}"]["sites"] for k in range(20)) == 5.0
    assert rows["c3"]["level"] == 3 and rows["x"]["sites"] == 8.0


def test_numbers_are_written_without_exponents(spark):
    row = spark.createDataFrame([(12345678.5, 0.00025, 1.5e10, 3.25)], "a double, b double, c double, d double")
    text = row.select(*[pipelines._plain_decimal(c).alias(c) for c in "abcd"]).first()
    assert list(text) == ["12345678.5", "0.00025", "15000000000", "3.25"]
