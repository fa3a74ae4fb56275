"""Text files that one stage of the work hands to the next, and the table rebuilt from them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.text import parse_decimal_comma
from panelkit.operators.columns import cast_columns, filter_any_null, rename_columns, select_columns, split_point_text
from panelkit.operators.geo import polygon_centroids
from panelkit.operators.joins import right_join_keys
from panelkit.plans.modeling import split_table
from panelkit.plans.static_block import INDICATORS, STATIC, static_inputs
from panelkit.session import RunFolder
from panelkit.sources.io import scan_delimited, write_csv, write_csv_decimal_comma
from panelkit.sources.tables import read_table

SPLITS = ("train", "test")


def write_places(outlines: DataFrame, path: str) -> None:
    """One row per commune: insee, nom, and the centroid as text ``c(x, y)``, null if the outline has no area."""
    named = outlines.groupBy("insee").agg(F.min_by(F.struct("nom", "rings"), F.struct("nom", "rings")).alias("of")).select("insee", "of.*")
    points = polygon_centroids(named.withColumn("place", F.struct("insee", "nom")), "place")
    text = F.format_string("c(%s, %s)", F.col("x").cast("string"), F.col("y").cast("string"))
    write_csv(points.select("place.*", F.when(F.col("x").isNotNull(), text).alias("point")), path)


def read_places(spark: SparkSession, path: str) -> DataFrame:
    """(insee, nom, x, y) from a file of ``write_places``."""
    places = split_point_text(scan_delimited(spark, path, sep=",", schema="insee string, nom string, point string", trim=False), "point", "x", "y")
    return cast_columns(select_columns(places, drop=["point"]), ["x", "y"], "double")


def read_static(spark: SparkSession, path: str) -> DataFrame:
    """Static inputs from a file with decimal commas."""
    texts = scan_delimited(spark, path, schema=", ".join(f"`{c}` string" for c in ["ninsee", *STATIC]), trim=False)
    return texts.select("ninsee", *[parse_decimal_comma(c).alias(c) for c in STATIC])


def reload_handover_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the static table, the places and the split lists as text files, and build one table from them.

    One row per listed commune. What a file lacks for a commune is null; everything else
    is what it was before writing. The communes that lack any indicator are written as a list.
    """
    run = RunFolder(spark, "reload_handover_files")
    write_csv_decimal_comma(static_inputs(spark, data_dir).select("ninsee", *STATIC), run.table("static"))
    write_places(read_table(spark, data_dir, "commune_outlines"), run.table("places"))
    split = run.write(split_table(spark, data_dir), "split")
    for name in SPLITS:
        write_csv(rename_columns(split.where(F.col("split") == name).select("ninsee"), {"ninsee": "Commune"}), run.table(name))

    lists = reduce(DataFrame.unionByName, [scan_delimited(spark, run.table(name), schema="Commune string", trim=False).withColumn("split", F.lit(name)) for name in SPLITS])
    static = right_join_keys(read_static(spark, run.table("static")), lists, "ninsee", "Commune")
    places = rename_columns(read_places(spark, run.table("places")), {"insee": "ninsee"})
    out = run.write(static.join(places, "ninsee", "left").select("ninsee", "split", "nom", "x", "y", *STATIC), "communes")
    write_csv(filter_any_null(out, f"^({'|'.join(INDICATORS)})$").select("ninsee"), run.table("without_all_indicators"))
    return out
