import csv
import random

import pytest

from panelkit.operators.columns import cast_columns
from panelkit.plans import handover
from panelkit.sources.indicators import records
from panelkit.sources.io import scan_delimited, write_csv

# Made up: texts that text files like to lose.
NAMES = ["", None, " a ", "\ta", 'say "x"', '"', "a;b,c", "two\nlines", "cr\rlf\r\n", "É’-", "\\", '\\"', "#x", "null", '""', "\n", "a\\\nb", " "]


def test_texts_survive_a_text_file(spark, tmp_path):
    rows = spark.createDataFrame([(f"{k:05d}", n, "end") for k, n in enumerate(NAMES)], "code string, name string, last string")
    for sep in ",;":
        path = str(tmp_path / f"names{ord(sep)}")
        write_csv(rows, path, sep=sep)
        back = scan_delimited(spark, path, sep=sep, schema=rows.schema, trim=False)
        assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))


def test_places_keep_names_and_points(spark, tmp_path):
    ring = [(0.1, 0.0), (4.1, 0.0), (4.1, 1 / 3), (0.1, 1 / 3)]
    outlines = [(f"{k:05d}", n, [ring] if k % 2 else [[(1.0, 1.0)] * 3]) for k, n in enumerate(NAMES)]
    df = spark.createDataFrame(outlines * 2, "insee string, nom string, rings array<array<struct<x: double, y: double>>>")
    handover.write_places(df, str(tmp_path / "places"))
    back = {r["insee"]: r for r in handover.read_places(spark, str(tmp_path / "places")).collect()}
    assert {k: r["nom"] for k, r in back.items()} == {c: n for c, n, _ in outlines}
    assert back["00000"]["x"] is None and (back["00001"]["x"], back["00001"]["y"]) == pytest.approx((2.1, 1 / 6), abs=1e-12)


def test_casts_take_no_type_suffix(spark):
    df = spark.createDataFrame([("12d",), ("12.f",), (" 1.5 ",), ("1e3",), ("x",), (None,)], "v string")
    assert [r["v"] for r in cast_columns(df, ["v"], "double").collect()] == [None, None, 1.5, 1000.0, None, None]


@pytest.mark.parametrize("block_lines", [1, 3, 1000])
def test_records_across_blocks_of_lines(spark, tmp_path, block_lines):
    draw = random.Random(5)
    fields = ["", "a", 'q"q', "x;y", "one\ntwo", "\n\n", "é", '"', ";", "1,5"]
    lines, want = [], {}
    for name in ("a_1", "b_1"):
        want[name] = [[draw.choice(fields) for _ in range(3)] + ["end"] for _ in range(40)]
        with open(tmp_path / name, "w", newline="") as f:
            csv.writer(f, delimiter=";", lineterminator="\n").writerows(want[name])
        text = 'made "up\n\n\n' + (tmp_path / name).read_text()  # an open quote before the header doesn't count
        lines += [(name, k + 1, line) for k, line in enumerate(text.split("\n"))]
    df = spark.createDataFrame(lines + lines[:50], "export_name string, line_no long, line string")
    got = {}
    for r in records(df, block_lines=block_lines).orderBy("export_name", "rec_no").collect():
        got.setdefault(r["export_name"], []).append(r["fields"])
    assert got == want
