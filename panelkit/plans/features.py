"""Jobs that transform, flag and impute static and panel features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators import profile
from panelkit.operators.impute import apply_chained, fit_chained, fit_medians, knn_impute, median_impute as fill_medians
from panelkit.operators.sampling import sample_n, seeded_hash
from panelkit.operators.transforms import (
    apply_standardizer,
    apply_yeo_johnson,
    fit_standardizer,
    fit_yeo_johnson,
    missing_flags as add_missing_flags,
)
from panelkit.plans import inputs
from panelkit.plans.sql_fragments import CLEAN_READINGS_CTE, DAILY_WEATHER_CTE, PANEL_CTE, with_ctes
from panelkit.plans.static import LAND_SHARES, TRANSPORT_NUMERIC, energy_pivot, land_profile, transport_table
from panelkit.sources.tables import POLLUTANTS, ROAD_CLASSES, read_table

YJ_COLUMNS = ["commune_area", "built_area_m2", "mean_height_m", "n_units"]
LAND_FILL_COLUMNS = ["mean_height_m", *LAND_SHARES]
LAND_SENTINEL = 777.0


def _land(spark: SparkSession, data_dir: str) -> DataFrame:
    return land_profile(read_table(spark, data_dir, "land_parcels"))


def _transport(spark: SparkSession, data_dir: str) -> DataFrame:
    return transport_table(read_table(spark, data_dir, "road_lengths"), read_table(spark, data_dir, "airport_distances"))


def yeo_johnson_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum-likelihood Yeo-Johnson power in [-5, 5] per land-profile column."""
    land = _land(spark, data_dir).select("insee", *[F.col(c).cast("double").alias(c) for c in YJ_COLUMNS])
    return fit_yeo_johnson(land, YJ_COLUMNS)


def yeo_johnson_apply(spark: SparkSession, data_dir: str, lambdas: dict[str, float] | None = None) -> DataFrame:
    """Apply given Yeo-Johnson powers (default 0) to land-profile columns, then z-score (sample sd)."""
    lambdas = lambdas or {c: 0.0 for c in YJ_COLUMNS}
    land = _land(spark, data_dir).select("insee", *[F.col(c).cast("double").alias(c) for c in YJ_COLUMNS])
    return apply_yeo_johnson(land, ["insee"], {c: lambdas.get(c, 0.0) for c in YJ_COLUMNS})


def standardize_columns(spark: SparkSession, data_dir: str, ddof: int = 1) -> DataFrame:
    """Z-score the transport columns (sample sd by default); the parameters are fitted first."""
    t = _transport(spark, data_dir)
    params = fit_standardizer(t, TRANSPORT_NUMERIC, ddof)
    return apply_standardizer(t, ["ninsee"], params)


def missing_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transport profile with a 0/1 missing indicator next to every column."""
    t = _transport(spark, data_dir)
    return add_missing_flags(t, [*TRANSPORT_NUMERIC, "nearest_airport"]).select(
        "ninsee", *TRANSPORT_NUMERIC, "nearest_airport", *[f"{c}_was_na" for c in [*TRANSPORT_NUMERIC, "nearest_airport"]]
    )


def median_impute(spark: SparkSession, data_dir: str, train_codes: list[str] | None = None) -> DataFrame:
    """Fill transport gaps with medians learnt on training communes only (default: all rows)."""
    t = _transport(spark, data_dir).select("ninsee", *TRANSPORT_NUMERIC)
    train = t if train_codes is None else t.filter(F.col("ninsee").isin(list(train_codes)))
    return fill_medians(t, TRANSPORT_NUMERIC, fit_medians(train, TRANSPORT_NUMERIC))


def knn_impute_static(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Fill transport gaps with the inverse-distance mean of the k nearest communes (exact)."""
    t = _transport(spark, data_dir).select("ninsee", *TRANSPORT_NUMERIC)
    return knn_impute(t, "ninsee", TRANSPORT_NUMERIC, k=k)


def knn_impute_blocked(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Nearest-neighbour imputation with donors restricted to the same department.

    Compares far fewer pairs than the exact method, and gives the same results
    when a commune's nearest donors lie in its department.
    """
    t = _transport(spark, data_dir).select("ninsee", *TRANSPORT_NUMERIC)
    t = t.withColumn("department", F.substring("ninsee", 1, 2))
    return knn_impute(t, "ninsee", TRANSPORT_NUMERIC, k=k, block="department")


def iterative_impute_mice(spark: SparkSession, data_dir: str, sample: int = 10000, seed: int = 42) -> DataFrame:
    """Chained-equation imputation of the panel's incomplete pollutant columns.

    The imputer is fitted on a seeded sample of panel rows and applied to
    every row; flags record which cells were imputed.
    """
    panel = inputs.panel(spark, data_dir).select("ninsee", "date", *POLLUTANTS)
    fit_rows = sample_n(panel, ["ninsee", "date"], sample, seed)
    model = fit_chained(fit_rows, POLLUTANTS)
    flagged = panel.select("*", *[F.col(p).isNull().cast("int").alias(f"{p}_imputed") for p in POLLUTANTS])
    return apply_chained(flagged, model).select("ninsee", "date", *POLLUTANTS, *[f"{p}_imputed" for p in POLLUTANTS])


def validate_imputer(
    spark: SparkSession, data_dir: str, mask_fraction: float = 0.1, seed: int = 7
) -> DataFrame:
    """Hide a tenth of each pollutant's known panel values, impute, and score the refill.

    The mask is a seeded hash of (commune, day, column), so it does not depend
    on partitioning. One row per column with RMSE, R squared and the number of
    hidden points (scores need more than five points), plus a mean-R² row.
    """
    panel = inputs.panel(spark, data_dir).select("ninsee", "date", *POLLUTANTS)
    buckets = 1_000_000
    hidden = {
        p: F.col(p).isNotNull()
        & (F.pmod(seeded_hash(seed, ["ninsee", "date", F.lit(p)]), F.lit(buckets)) < F.lit(int(mask_fraction * buckets)))
        for p in POLLUTANTS
    }
    masked = panel.select(
        "ninsee", "date",
        *[F.when(hidden[p], F.lit(None).cast("double")).otherwise(F.col(p)).alias(p) for p in POLLUTANTS],
        *[F.col(p).alias(f"{p}_true") for p in POLLUTANTS],
        *[hidden[p].alias(f"{p}_hidden") for p in POLLUTANTS],
    )
    model = fit_chained(masked.select("ninsee", "date", *POLLUTANTS), POLLUTANTS)
    filled = apply_chained(masked, model)
    parts = [
        filled.filter(F.col(f"{p}_hidden")).select(F.lit(p).alias("column"), F.col(f"{p}_true").alias("y"), F.col(p).alias("yhat"))
        for p in POLLUTANTS
    ]
    scored = parts[0]
    for part in parts[1:]:
        scored = scored.unionByName(part)
    err = F.col("y") - F.col("yhat")
    g = scored.groupBy("column").agg(
        F.count(F.lit(1)).alias("points"),
        F.sqrt(F.avg(err * err)).alias("_rmse"),
        F.when(F.var_pop("y") > 0, F.lit(1.0) - F.sum(err * err) / (F.var_pop("y") * F.count(F.lit(1)))).alias("_r2"),
    )
    ok = F.col("points") > 5
    per = g.select("column", F.when(ok, F.col("_rmse")).alias("rmse"), F.when(ok, F.col("_r2")).alias("r2"), "points")
    mean_row = per.agg(F.lit("mean").alias("column"), F.lit(None).cast("double").alias("rmse"), F.avg("r2").alias("r2"), F.sum("points").alias("points"))
    return per.unionByName(mean_row)


def land_flagged_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows with land columns: flagged and set to 777 where the commune has no land profile.

    The land profile has one row per commune; adaptive execution broadcasts it
    when its measured size is small and shuffles otherwise.
    """
    p = inputs.panel(spark, data_dir)
    land = _land(spark, data_dir).select(F.col("insee").alias("ninsee"), *LAND_FILL_COLUMNS)
    j = p.join(land, "ninsee", "left")
    flag = F.col("share_built").isNull().cast("int")
    return j.select(
        *p.columns,
        flag.alias("land_comp_missing"),
        *[
            F.when(flag == 1, F.lit(LAND_SENTINEL)).otherwise(F.coalesce(F.col(c), F.lit(LAND_SENTINEL))).alias(c)
            for c in LAND_FILL_COLUMNS
        ],
    )


def land_gap_flag_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily panel rows with land shares attached, flagged and filled with 777 when absent."""
    return land_flagged_panel(spark, data_dir).select("ninsee", "date", "land_comp_missing", *LAND_FILL_COLUMNS)


def flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows with and without the missing-land flag."""
    f = land_flagged_panel(spark, data_dir)
    return f.agg(
        F.coalesce(F.sum("land_comp_missing"), F.lit(0)).cast("long").alias("n_flagged"),
        F.coalesce(F.sum(1 - F.col("land_comp_missing")), F.lit(0)).cast("long").alias("n_unflagged"),
    )


def drop_sparse_columns(spark: SparkSession, data_dir: str, max_fraction: float = 0.2) -> DataFrame:
    """Null fraction of each energy-profile column; columns above 20% null are dropped."""
    e = energy_pivot(read_table(spark, data_dir, "energy_sectors"))
    cols = [c for c in e.columns if c != "code_commune"]
    prof = profile.null_profile(e, cols)
    rows = e.count()
    frac = F.col("n_missing") / F.lit(float(max(rows, 1)))
    # Compare counts, not rounded fractions, so exactly 20% null is kept.
    kept = F.col("n_missing") <= F.lit(max_fraction * rows + 1e-9)
    return prof.select("column_name", frac.alias("null_fraction"), kept.alias("kept"))


def row_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of null cells in each road-length row, all seven columns counted."""
    roads = read_table(spark, data_dir, "road_lengths")
    return profile.row_null_profile(roads, "ninsee", ["ninsee", *ROAD_CLASSES])



_TRANSPORT_CTE = r"""
r AS (SELECT regexp_replace(ninsee, '^\s+|\s+$', '', 'g') AS ninsee, """ + ", ".join(
    f"CASE WHEN {c} IS NULL OR regexp_replace({c}, '^\\s+|\\s+$', '', 'g') = '' THEN 0.0 "
    f"ELSE TRY_CAST(replace(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), ',', '.') AS DOUBLE) END AS {c}"
    for c in ROAD_CLASSES
) + r""" FROM road_lengths),
a AS (SELECT regexp_replace(ninsee, '^\s+|\s+$', '', 'g') AS ninsee, nearest_airport,
        CASE WHEN isnan(distance_km) THEN NULL ELSE distance_km END AS airport_distance_km FROM airport_distances),
t AS (SELECT coalesce(r.ninsee, a.ninsee) AS ninsee, """ + ", ".join(f"r.{c}" for c in ROAD_CLASSES) + r""",
        a.nearest_airport, a.airport_distance_km FROM r FULL OUTER JOIN a ON r.ninsee = a.ninsee)"""

ROW_NULL_PROFILE_SQL = (
    "SELECT ninsee, 100.0 * ("
    + " + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in ["ninsee", *ROAD_CLASSES])
    + ") / 7 AS pct_missing FROM road_lengths"
)

MISSING_FLAGS_SQL = (
    "WITH " + _TRANSPORT_CTE.strip() + "\nSELECT ninsee, "
    + ", ".join([*TRANSPORT_NUMERIC, "nearest_airport"])
    + ", "
    + ", ".join(f"CAST({c} IS NULL AS INTEGER) AS {c}_was_na" for c in [*TRANSPORT_NUMERIC, "nearest_airport"])
    + " FROM t"
)

STANDARDIZE_COLUMNS_SQL = (
    "WITH " + _TRANSPORT_CTE.strip() + ",\ns AS (SELECT "
    + ", ".join(f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}" for c in TRANSPORT_NUMERIC)
    + " FROM t)\nSELECT ninsee, "
    + ", ".join(
        f"CASE WHEN {c} IS NULL THEN NULL WHEN s_{c} IS NULL OR s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS z_{c}"
        for c in TRANSPORT_NUMERIC
    )
    + " FROM t, s"
)

MEDIAN_IMPUTE_SQL = (
    "WITH " + _TRANSPORT_CTE.strip() + ",\nm AS (SELECT "
    + ", ".join(f"quantile_cont({c}, 0.5) AS med_{c}" for c in TRANSPORT_NUMERIC)
    + " FROM t)\nSELECT ninsee, "
    + ", ".join(f"coalesce({c}, med_{c}) AS {c}" for c in TRANSPORT_NUMERIC)
    + " FROM t, m"
)

_LAND_CTE = r"""
units AS (SELECT DISTINCT ON (identifier) * FROM land_parcels),
lg AS (
    SELECT regexp_replace(insee, '^\s+|\s+$', '', 'g') AS ninsee, max(st_areasha) AS area,
        avg(CASE WHEN hre > 0 THEN hre END) AS mean_height_m,
        coalesce(sum(bur / 100 * area_m2), 0) AS b, coalesce(sum(ror / 100 * area_m2), 0) AS m,
        coalesce(sum(bsr / 100 * area_m2), 0) AS s, coalesce(sum(war / 100 * area_m2), 0) AS w,
        coalesce(sum(ver / 100 * vhr / 100 * area_m2), 0) AS t, coalesce(sum(ver / 100 * (1 - vhr / 100) * area_m2), 0) AS l
    FROM units GROUP BY 1
),
land AS (
    SELECT ninsee, mean_height_m,
        CASE WHEN area <> 0 THEN b / area END AS share_built, CASE WHEN area <> 0 THEN m / area END AS share_mineral,
        CASE WHEN area <> 0 THEN s / area END AS share_soil, CASE WHEN area <> 0 THEN w / area END AS share_water,
        CASE WHEN area <> 0 THEN t / area END AS share_trees, CASE WHEN area <> 0 THEN l / area END AS share_low_veg
    FROM lg
),
flagged AS (
    SELECT p.ninsee, p.date, CAST(l.share_built IS NULL AS INTEGER) AS land_comp_missing, """ + ", ".join(
    f"CASE WHEN l.share_built IS NULL THEN 777.0 ELSE coalesce(l.{c}, 777.0) END AS {c}" for c in LAND_FILL_COLUMNS
) + r"""
    FROM panel p LEFT JOIN land l ON p.ninsee = l.ninsee
)"""

YEO_JOHNSON_APPLY_SQL = (
    r"""
WITH units AS (SELECT DISTINCT ON (identifier) * FROM land_parcels),
lg AS (
    SELECT regexp_replace(insee, '^\s+|\s+$', '', 'g') AS insee, max(st_areasha) AS commune_area,
        CAST(coalesce(sum(are), 0) AS DOUBLE) AS built_area_m2, avg(CASE WHEN hre > 0 THEN hre END) AS mean_height_m,
        CAST(count(identifier) AS DOUBLE) AS n_units
    FROM units GROUP BY 1
),
psi AS (
    SELECT insee, """
    + ", ".join(f"CASE WHEN {c} >= 0 THEN ln({c} + 1) ELSE -(power(1 - {c}, 2) - 1) / 2 END AS {c}" for c in YJ_COLUMNS)
    + r"""
    FROM lg
),
st AS (SELECT """
    + ", ".join(f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}" for c in YJ_COLUMNS)
    + r""" FROM psi)
SELECT insee, """
    + ", ".join(f"CASE WHEN s_{c} IS NULL OR s_{c} = 0 THEN NULL ELSE ({c} - m_{c}) / s_{c} END AS yj_{c}" for c in YJ_COLUMNS)
    + " FROM psi, st"
)

LAND_GAP_FLAG_FILL_SQL = with_ctes(
    CLEAN_READINGS_CTE, DAILY_WEATHER_CTE, PANEL_CTE, _LAND_CTE,
    body="SELECT ninsee, date, land_comp_missing, " + ", ".join(LAND_FILL_COLUMNS) + " FROM flagged",
)

FLAG_COUNTS_SQL = with_ctes(
    CLEAN_READINGS_CTE, DAILY_WEATHER_CTE, PANEL_CTE, _LAND_CTE,
    body="""SELECT CAST(coalesce(sum(land_comp_missing), 0) AS BIGINT) AS n_flagged,
        CAST(count(*) - coalesce(sum(land_comp_missing), 0) AS BIGINT) AS n_unflagged FROM flagged""",
)


def _sparse_sql() -> str:
    from panelkit.plans.static import ENERGY_SECTOR_PIVOT_SQL, SECTORS

    cols = [f"nb_sites_{s}" for s in SECTORS] + ["nb_sites_total"] + [f"conso_{s}" for s in SECTORS] + ["conso_total"]
    parts = [
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_missing, count(*) AS n FROM ep" for c in cols
    ]
    union = " UNION ALL ".join(parts)
    return (
        f"WITH ep AS ({ENERGY_SECTOR_PIVOT_SQL}), np AS ({union}) "
        "SELECT column_name, n_missing / n AS null_fraction, n_missing <= 0.2 * n + 1e-9 AS kept FROM np"
    )


DROP_SPARSE_COLUMNS_SQL = _sparse_sql()
