"""Jobs that reduce the static sources to one row per commune and join them.

Land parcels, sector readings, road lengths, airport distances, outlines and
indicator exports each become a per-commune profile; ``build_static_table``
joins them. Fact-sized inputs (land parcels) are reduced with partial
aggregation before any join, so a commune holding a large share of the rows
is combined map-side instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.text import REGION_DEPARTMENTS, nan_to_null, parse_decimal_comma, strip_ws
from panelkit.operators.geo import polygon_centroids
from panelkit.session import RunFolder
from panelkit.sources.indicators import header_names, parse_exports, records
from panelkit.sources.tables import ROAD_CLASSES, read_table

SECTORS = ["agriculture", "industrie", "inconnu", "residentiel", "tertiaire"]

LAND_COLUMNS = [
    "insee", "commune_area", "n_units", "built_area_m2", "mean_height_m", "share_built", "share_mineral",
    "share_soil", "share_water", "share_trees", "share_low_veg", "share_sum",
]
LAND_SHARES = ["share_built", "share_mineral", "share_soil", "share_water", "share_trees", "share_low_veg"]
TRANSPORT_NUMERIC = [*ROAD_CLASSES, "airport_distance_km"]

# Indicator variables that are counts and are split among a parent's children.
ADDITIVE_INDICATORS = [
    "Population", "Pop_0_14", "Pop_15_29", "Pop_30_44", "Pop_45_59", "Pop_60_74", "Pop_Over74", "Dwellings", "Jobs",
]


def land_profile(parcels: DataFrame) -> DataFrame:
    """One land profile per commune from land-cover units (see ``land_cover_profile``)."""
    units = parcels.dropDuplicates(["identifier"])
    area = F.col("area_m2")

    def zsum(c):
        return F.coalesce(F.sum(c), F.lit(0.0))

    g = units.groupBy(strip_ws("insee").alias("insee")).agg(
        F.max("st_areasha").alias("commune_area"),
        F.count("identifier").alias("n_units"),
        zsum(F.col("are")).alias("built_area_m2"),
        F.avg(F.when(F.col("hre") > 0, F.col("hre"))).alias("mean_height_m"),
        zsum(F.col("bur") / 100 * area).alias("_built"),
        zsum(F.col("ror") / 100 * area).alias("_mineral"),
        zsum(F.col("bsr") / 100 * area).alias("_soil"),
        zsum(F.col("war") / 100 * area).alias("_water"),
        zsum(F.col("ver") / 100 * F.col("vhr") / 100 * area).alias("_trees"),
        zsum(F.col("ver") / 100 * (1 - F.col("vhr") / 100) * area).alias("_low_veg"),
    )
    ok = F.col("commune_area") != 0
    shares = {s: F.when(ok, F.col(f"_{s[6:]}") / F.col("commune_area")) for s in LAND_SHARES}
    out = g.select("insee", "commune_area", "n_units", "built_area_m2", "mean_height_m", *[v.alias(k) for k, v in shares.items()])
    total = sum((F.col(s) for s in LAND_SHARES[1:]), F.col(LAND_SHARES[0]))
    return out.withColumn("share_sum", total).select(*LAND_COLUMNS)


def land_cover_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Built area, mean building height and area shares of each cover type per commune.

    Shares divide by the commune's own area, not the units' total. The profile
    table is written and read back.
    """
    run = RunFolder(spark, "land_cover_profile")
    land_profile(read_table(spark, data_dir, "land_parcels")).write.parquet(run.table("land_profile"))
    return spark.read.parquet(run.table("land_profile")).select(*LAND_COLUMNS)


def energy_pivot(sectors: DataFrame) -> DataFrame:
    """Sites and consumption per sector as columns, plus all-sector totals, in one aggregation.

    A sector present only with nulls gives 0, an absent sector null; totals
    sum the five cells skipping nulls.
    """
    # Exact repeats are decided on the delivered values, before names are normalised.
    rows = sectors.distinct().select(
        strip_ws("code_commune").alias("code_commune"),
        F.lower(strip_ws("code_grand_secteur")).alias("_sector"),
        "nb_sites",
        nan_to_null("conso_totale_mwh").alias("conso_totale_mwh"),
    )
    aggs = []
    for s in SECTORS:
        present = F.count_if(F.col("_sector") == s) > 0
        aggs.append(F.when(present, F.coalesce(F.sum(F.when(F.col("_sector") == s, F.col("nb_sites"))), F.lit(0))).cast("long").alias(f"nb_sites_{s}"))
        aggs.append(F.when(present, F.coalesce(F.sum(F.when(F.col("_sector") == s, F.col("conso_totale_mwh"))), F.lit(0.0))).alias(f"conso_{s}"))
    g = rows.groupBy("code_commune").agg(*aggs)

    def total(prefix, zero):
        return sum((F.coalesce(F.col(f"{prefix}_{s}"), F.lit(zero)) for s in SECTORS[1:]), F.coalesce(F.col(f"{prefix}_{SECTORS[0]}"), F.lit(zero)))

    return g.select(
        "code_commune",
        *[f"nb_sites_{s}" for s in SECTORS],
        total("nb_sites", 0).cast("long").alias("nb_sites_total"),
        *[f"conso_{s}" for s in SECTORS],
        total("conso", 0.0).alias("conso_total"),
    )


def energy_sector_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per commune with sites and consumption per sector and in total; written and read back."""
    run = RunFolder(spark, "energy_sector_pivot")
    out = energy_pivot(read_table(spark, data_dir, "energy_sectors"))
    cols = out.columns
    out.write.parquet(run.table("energy_profile"))
    return spark.read.parquet(run.table("energy_profile")).select(*cols)


def transport_table(roads: DataFrame, airports: DataFrame) -> DataFrame:
    """Road km by class (decimal comma read; empty means 0 when the commune has a road row)
    fully joined with the nearest-airport distance on the trimmed code."""
    r = roads.select(
        strip_ws("ninsee").alias("ninsee"),
        F.lit(True).alias("_has_roads"),
        *[
            F.when(F.col(c).isNull() | (strip_ws(c) == ""), F.lit(0.0)).otherwise(parse_decimal_comma(c)).alias(c)
            for c in ROAD_CLASSES
        ],
    )
    a = airports.select(
        strip_ws("ninsee").alias("ninsee"), "nearest_airport", nan_to_null("distance_km").alias("airport_distance_km")
    )
    return r.join(a, "ninsee", "full").select("ninsee", *ROAD_CLASSES, "nearest_airport", "airport_distance_km")


def transport_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One transport row per commune found in either the road or the airport table."""
    return transport_table(read_table(spark, data_dir, "road_lengths"), read_table(spark, data_dir, "airport_distances"))


def commune_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area centroid of each commune's outline rings (planar), written and read back."""
    run = RunFolder(spark, "commune_centroids")
    out = polygon_centroids(read_table(spark, data_dir, "commune_outlines"), "insee")
    out.write.parquet(run.table("centroids"))
    return spark.read.parquet(run.table("centroids")).select("insee", "x", "y", "area_m2", "n_rings")


def _indicator_inputs(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "indicator_lines"), read_table(spark, data_dir, "column_crosswalk")


def parse_indicator_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One numeric value per indicator record and clean variable name; written and read back."""
    lines, cw = _indicator_inputs(spark, data_dir)
    run = RunFolder(spark, "parse_indicator_exports")
    parse_exports(lines, cw).write.parquet(run.table("indicators"))
    return spark.read.parquet(run.table("indicators")).select("export_kind", "ninsee", "variable", "value")


def indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed indicator rows, computed lazily for downstream jobs."""
    lines, cw = _indicator_inputs(spark, data_dir)
    return parse_exports(lines, cw)


def indicator_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each export column's raw header, its clean name and whether it is kept."""
    lines, cw = _indicator_inputs(spark, data_dir)
    names = header_names(records(lines), cw)
    return names.select("export_name", "position", "raw", "clean", (F.col("clean") != "Drop").alias("kept"), "matched")


def triage_indicator_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each (export kind, variable) complete (0% missing), impute (< 15%) or drop (>= 15%)."""
    rows = indicators(spark, data_dir)
    # files of one kind may have different headers; a record without the column lacks the value too
    records = rows.groupBy("export_kind").agg(F.count_distinct("ninsee").alias("records"))
    present = rows.groupBy("export_kind", "variable").agg(F.count_distinct(F.when(F.col("value").isNotNull(), F.col("ninsee"))).alias("present"))
    g = present.join(F.broadcast(records), "export_kind").withColumn("pct_missing", (F.col("records") - F.col("present")) * 100.0 / F.col("records"))
    label = F.when(F.col("pct_missing") == 0, "complete").when(F.col("pct_missing") < 15, "impute").otherwise("drop")
    return g.select("export_kind", "variable", "pct_missing", label.alias("label"))


def drop_empty_indicator_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """(export kind, variable) pairs whose value is null in every record, with the record count."""
    rows = indicators(spark, data_dir)
    g = rows.groupBy("export_kind", "variable").agg(
        F.count(F.lit(1)).alias("n_records"), F.count("value").alias("_present")
    )
    return g.filter(F.col("_present") == 0).select("export_kind", "variable", "n_records")


def filter_department_prefix(spark: SparkSession, data_dir: str, prefixes=tuple(REGION_DEPARTMENTS)) -> DataFrame:
    """Indicator rows of communes whose trimmed code starts with a listed department."""
    rows = indicators(spark, data_dir)
    code = strip_ws("ninsee")
    keep = F.lit(False)
    for p in prefixes:
        keep = keep | code.startswith(p)
    return rows.filter(F.col("ninsee").isNotNull() & (code != "") & keep)


def inherit_from_parent(rows: DataFrame, parents: DataFrame, additive=tuple(ADDITIVE_INDICATORS)) -> DataFrame:
    """Give children the (export kind, variable) values they lack but their parent has.

    A parent with several rows for a key contributes their mean; additive
    variables are divided by the parent's number of children. Added rows
    carry ``inherited = true``.
    """
    links = parents.select(strip_ws("child_insee").alias("child"), strip_ws("parent_insee").alias("parent")).distinct()
    n_children = links.groupBy("parent").agg(F.count(F.lit(1)).alias("_kids"))
    parent_vals = (
        rows.join(links.select(F.col("parent").alias("ninsee")).distinct(), "ninsee", "left_semi")
        .groupBy(F.col("ninsee").alias("parent"), "export_kind", "variable")
        .agg(F.avg("value").alias("_pv"))
    )
    have = rows.select(F.col("ninsee").alias("child"), "export_kind", "variable").distinct()
    cand = links.join(parent_vals, "parent").join(n_children, "parent")
    missing = cand.join(have, ["child", "export_kind", "variable"], "left_anti")
    value = F.when(F.col("variable").isin(list(additive)), F.col("_pv") / F.col("_kids")).otherwise(F.col("_pv"))
    added = missing.select("export_kind", F.col("child").alias("ninsee"), "variable", value.alias("value"), F.lit(True).alias("inherited"))
    return rows.select("export_kind", "ninsee", "variable", "value", F.lit(False).alias("inherited")).unionByName(added)


def inherit_parent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """All parsed indicator rows plus the rows districts inherit from their parent city."""
    return inherit_from_parent(indicators(spark, data_dir), read_table(spark, data_dir, "district_parents"))


def communes_without_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communes with pollutant readings but no record in any indicator export, with raw row counts."""
    from panelkit.functions.text import ROLLUP_CODES

    raw = read_table(spark, data_dir, "pollutant_daily")
    code = strip_ws("ninsee")
    counted = raw.filter((code != "") & ~code.isin(ROLLUP_CODES)).groupBy(code.alias("ninsee")).agg(F.count(F.lit(1)).alias("n_rows"))
    with_records = indicators(spark, data_dir).select(strip_ws("ninsee").alias("ninsee")).filter(F.col("ninsee").isNotNull()).distinct()
    return counted.join(with_records, "ninsee", "left_anti")


LAND_COVER_PROFILE_SQL = r"""
WITH units AS (SELECT DISTINCT ON (identifier) * FROM land_parcels),
g AS (
    SELECT regexp_replace(insee, '^\s+|\s+$', '', 'g') AS insee, max(st_areasha) AS commune_area,
        count(identifier) AS n_units, coalesce(sum(are), 0) AS built_area_m2,
        avg(CASE WHEN hre > 0 THEN hre END) AS mean_height_m,
        coalesce(sum(bur / 100 * area_m2), 0) AS b, coalesce(sum(ror / 100 * area_m2), 0) AS m,
        coalesce(sum(bsr / 100 * area_m2), 0) AS s, coalesce(sum(war / 100 * area_m2), 0) AS w,
        coalesce(sum(ver / 100 * vhr / 100 * area_m2), 0) AS t, coalesce(sum(ver / 100 * (1 - vhr / 100) * area_m2), 0) AS l
    FROM units GROUP BY 1
)
SELECT insee, commune_area, n_units, built_area_m2, mean_height_m,
    CASE WHEN commune_area <> 0 THEN b / commune_area END AS share_built,
    CASE WHEN commune_area <> 0 THEN m / commune_area END AS share_mineral,
    CASE WHEN commune_area <> 0 THEN s / commune_area END AS share_soil,
    CASE WHEN commune_area <> 0 THEN w / commune_area END AS share_water,
    CASE WHEN commune_area <> 0 THEN t / commune_area END AS share_trees,
    CASE WHEN commune_area <> 0 THEN l / commune_area END AS share_low_veg,
    CASE WHEN commune_area <> 0 THEN (b + m + s + w + t + l) / commune_area END AS share_sum
FROM g
"""

ENERGY_SECTOR_PIVOT_SQL = (
    r"""
WITH rows AS (
    SELECT regexp_replace(code_commune, '^\s+|\s+$', '', 'g') AS code_commune,
        lower(regexp_replace(code_grand_secteur, '^\s+|\s+$', '', 'g')) AS sector, nb_sites,
        CASE WHEN isnan(conso_totale_mwh) THEN NULL ELSE conso_totale_mwh END AS conso
    FROM (SELECT DISTINCT * FROM energy_sectors)
),
g AS (SELECT code_commune, """
    + ",\n    ".join(
        f"CASE WHEN count(*) FILTER (WHERE sector = '{s}') > 0 THEN coalesce(sum(nb_sites) FILTER (WHERE sector = '{s}'), 0) END AS nb_sites_{s}, "
        f"CASE WHEN count(*) FILTER (WHERE sector = '{s}') > 0 THEN coalesce(sum(conso) FILTER (WHERE sector = '{s}'), 0) END AS conso_{s}"
        for s in SECTORS
    )
    + """ FROM rows GROUP BY code_commune)
SELECT code_commune, """
    + ", ".join(f"CAST(nb_sites_{s} AS BIGINT) AS nb_sites_{s}" for s in SECTORS)
    + ", CAST(" + " + ".join(f"coalesce(nb_sites_{s}, 0)" for s in SECTORS) + " AS BIGINT) AS nb_sites_total, "
    + ", ".join(f"conso_{s}" for s in SECTORS)
    + ", " + " + ".join(f"coalesce(conso_{s}, 0)" for s in SECTORS) + " AS conso_total FROM g"
)

TRANSPORT_PROFILE_SQL = (
    r"""
WITH r AS (SELECT regexp_replace(ninsee, '^\s+|\s+$', '', 'g') AS ninsee, """
    + ", ".join(
        f"CASE WHEN {c} IS NULL OR regexp_replace({c}, '^\\s+|\\s+$', '', 'g') = '' THEN 0.0 "
        f"ELSE TRY_CAST(replace(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), ',', '.') AS DOUBLE) END AS {c}"
        for c in ROAD_CLASSES
    )
    + r""" FROM road_lengths),
a AS (SELECT regexp_replace(ninsee, '^\s+|\s+$', '', 'g') AS ninsee, nearest_airport,
        CASE WHEN isnan(distance_km) THEN NULL ELSE distance_km END AS airport_distance_km FROM airport_distances)
SELECT coalesce(r.ninsee, a.ninsee) AS ninsee, """
    + ", ".join(f"r.{c}" for c in ROAD_CLASSES)
    + r""", a.nearest_airport, a.airport_distance_km
FROM r FULL OUTER JOIN a ON r.ninsee = a.ninsee
"""
)

COMMUNE_CENTROIDS_SQL = r"""
WITH rings AS (
    SELECT insee, ring_no, ring FROM (
        SELECT insee, generate_subscripts(rings, 1) AS ring_no, unnest(rings) AS ring FROM commune_outlines)
),
closed AS (
    SELECT insee, ring_no,
        CASE WHEN ring[len(ring)].x <> ring[1].x OR ring[len(ring)].y <> ring[1].y THEN list_append(ring, ring[1]) ELSE ring END AS pts,
        ring[1].x AS x0, ring[1].y AS y0
    FROM rings
),
edges AS (
    SELECT insee, ring_no, x0, y0, pts[i].x - x0 AS ax, pts[i].y - y0 AS ay, pts[i + 1].x - x0 AS qx, pts[i + 1].y - y0 AS qy
    FROM closed, range(1, len(pts)) t(i)
),
ring_sums AS (
    SELECT insee, ring_no, x0, y0, sum(ax * qy - qx * ay) / 2 AS a,
        sum((ax + qx) * (ax * qy - qx * ay)) AS cx, sum((ay + qy) * (ax * qy - qx * ay)) AS cy
    FROM edges GROUP BY insee, ring_no, x0, y0
),
per AS (
    SELECT insee, sum(CASE WHEN a <> 0 THEN abs(a) ELSE 0 END) AS area,
        sum(CASE WHEN a <> 0 THEN abs(a) * (x0 + cx / (6 * a)) ELSE 0 END) AS sx,
        sum(CASE WHEN a <> 0 THEN abs(a) * (y0 + cy / (6 * a)) ELSE 0 END) AS sy
    FROM ring_sums GROUP BY insee
)
SELECT o.insee, CASE WHEN p.area > 0 THEN p.sx / p.area END AS x, CASE WHEN p.area > 0 THEN p.sy / p.area END AS y,
    coalesce(p.area, 0.0) AS area_m2, CAST(len(o.rings) AS INTEGER) AS n_rings
FROM commune_outlines o LEFT JOIN per p ON o.insee = p.insee
"""
