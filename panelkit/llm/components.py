"""Connected components of a graph that is only ever held as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.session import RunFolder


def connected_components(links: DataFrame, folder: RunFolder, name: str = "components") -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is its smallest node.

    Large-star and small-star steps in turn: each node hands its neighbours to the
    smallest of them, until every node points at the smallest node of its component.
    A step is two joins and writes its links to the shared folder, so that the plan
    stays short. A node with many neighbours is never gathered in one row.
    """
    spark = links.sparkSession
    edges = links.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).where("v <> u").distinct()
    before, step = None, 0
    while True:
        path = folder.table(f"{name}-{step}")
        edges.write.parquet(path)
        edges = spark.read.parquet(path)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("v").alias("node"), F.col("u").alias("component")).unionByName(
                edges.select(F.col("u").alias("node"), F.col("u").alias("component")).distinct())
        both = edges.unionByName(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
        least = both.groupBy("v").agg(F.least(F.min("u"), F.first("v")).alias("m"))
        large = both.join(least, "v").where("u > v").select(F.col("u").alias("v"), F.col("m").alias("u")).distinct()
        least = large.groupBy("v").agg(F.min("u").alias("m"))
        small = large.join(least, "v").where("u <> m").select(F.col("u").alias("v"), F.col("m").alias("u"))
        edges = small.unionByName(least.select("v", F.col("m").alias("u"))).distinct()
        if step:
            folder.release(f"{name}-{step - 1}")
        before, step = now, step + 1
