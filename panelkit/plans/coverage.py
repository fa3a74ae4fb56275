"""What is there before modelling: coverage of each source, and how features relate to pollutants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.text import strip_ws
from panelkit.operators import profile
from panelkit.operators.relations import hexagon_counts, pair_sums
from panelkit.plans import inputs
from panelkit.plans.static import indicators
from panelkit.plans.static_block import STATIC, static_inputs
from panelkit.session import RunFolder
from panelkit.sources.tables import POLLUTANTS, WEATHER_VARIABLES, read_table

#: Sources of static records: their table and its column of commune codes.
RECORDS = {"land": ("land_parcels", "insee"), "energy": ("energy_sectors", "code_commune"), "roads": ("road_lengths", "ninsee"), "airport": ("airport_distances", "ninsee")}


def panel_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per commune: days of each daily source, and where each static record comes from.

    A static record is the commune's own, or that of the city it is a district of, or there is none.
    """
    readings = inputs.readings(spark, data_dir)
    complete = [F.col(c).isNotNull() for c in WEATHER_VARIABLES]
    weather = inputs.weather(spark, data_dir).where(F.forall(F.array(*complete), lambda x: x))
    days = readings.groupBy("ninsee").agg(F.count("*").alias("n_readings"), *[F.count(p).alias(f"n_{p}") for p in POLLUTANTS])
    of = lambda table, column: read_table(spark, data_dir, table).select(strip_ws(column).alias("ninsee"))
    found = indicators(spark, data_dir).select(strip_ws("ninsee").alias("ninsee"), F.lit("indicators").alias("source"))
    for source, (table, column) in RECORDS.items():
        found = found.unionByName(of(table, column).withColumn("source", F.lit(source)))
    sources = [*RECORDS, "indicators"]
    has = found.groupBy("ninsee").agg(*[F.max(F.col("source") == s).alias(s) for s in sources])
    links = read_table(spark, data_dir, "district_parents").select(strip_ws("child_insee").alias("ninsee"), strip_ws("parent_insee").alias("parent")).distinct()
    parents = links.join(has.withColumnRenamed("ninsee", "parent"), "parent").groupBy("ninsee").agg(*[F.max(s).alias(f"parent_{s}") for s in sources])
    codes = of("commune_outlines", "insee").unionByName(readings.select("ninsee")).where("ninsee <> ''").distinct()
    joined = (codes.join(days, "ninsee", "left").join(weather.groupBy("ninsee").agg(F.count("*").alias("n_weather_days")), "ninsee", "left")
              .join(inputs.panel(spark, data_dir).groupBy("ninsee").agg(F.count("*").alias("n_panel_days")), "ninsee", "left").join(has, "ninsee", "left").join(parents, "ninsee", "left"))
    counts = ["n_readings", *[f"n_{p}" for p in POLLUTANTS], "n_weather_days", "n_panel_days"]
    return joined.select("ninsee", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts], *[F.when(F.col(s), "own").when(F.col(f"parent_{s}"), "parent").otherwise("none").alias(s) for s in sources])


def profile_panel_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hexagonal cell counts of every panel feature against every pollutant.

    Each feature's summary, histogram and density, and each pair's correlation and line, are written beside it.
    """
    run = RunFolder(spark, "profile_panel_relations")
    features = [*WEATHER_VARIABLES, *STATIC]
    rows = run.write(inputs.panel(spark, data_dir).join(static_inputs(spark, data_dir), "ninsee", "left"), "panel")
    long = profile.stack(rows, features)
    profile.column_summary(long).write.parquet(run.table("summaries"))
    profile.fixed_histogram(long, 30).write.parquet(run.table("histograms"))
    profile.kernel_density(long).write.parquet(run.table("densities"))
    pair_sums(rows, features, POLLUTANTS).write.parquet(run.table("pairs"))
    return run.write(hexagon_counts(rows, features, POLLUTANTS), "cells").select("feature", "target", "centre_u", "centre_v", "n")
