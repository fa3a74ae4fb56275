"""Profiles of the daily panel: summaries, histograms, densities, hexbins and pair statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators import profile
from panelkit.operators.relations import pair_sums
from panelkit.plans import inputs
from panelkit.plans.sql_fragments import CLEAN_READINGS_CTE, DAILY_WEATHER_CTE, PANEL_CTE, WEATHER_VARS, with_ctes
from panelkit.session import RunFolder
from panelkit.sources.tables import POLLUTANTS, WEATHER_VARIABLES

PANEL_VARIABLES = [*POLLUTANTS, *WEATHER_VARIABLES]


def _panel_long(spark: SparkSession, data_dir: str, cols) -> DataFrame:
    return profile.stack(inputs.panel(spark, data_dir), cols)


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, missing, min, quartiles, mean, max and sample sd of every panel variable."""
    return profile.column_summary(_panel_long(spark, data_dir, PANEL_VARIABLES))


def outcome_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, SD, Min, Q1, Median, Q3, Max of the three targets as rows, rounded half-to-even."""
    s = profile.column_summary(_panel_long(spark, data_dir, POLLUTANTS))
    stats = [("Mean", "mean"), ("SD", "sd"), ("Min", "min"), ("Q1", "q1"), ("Median", "median"), ("Q3", "q3"), ("Max", "max")]
    long = s.select(
        "variable",
        F.inline(F.array(*[F.struct(F.lit(i).alias("_o"), F.lit(lbl).alias("statistic"), F.col(c).alias("v")) for i, (lbl, c) in enumerate(stats)])),
    )
    wide = long.groupBy("_o", "statistic").pivot("variable", POLLUTANTS).agg(F.first("v"))
    return wide.orderBy("_o").select("statistic", *[F.bround(F.col(p), 1).alias(p) for p in POLLUTANTS])


def histogram_fd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freedman-Diaconis density histogram of each pollutant in the panel."""
    return profile.fd_histogram(_panel_long(spark, data_dir, POLLUTANTS))


def histogram_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty equal-width bins from min to max for every panel variable."""
    return profile.fixed_histogram(_panel_long(spark, data_dir, PANEL_VARIABLES), 30)


def kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of each pollutant on 512 even grid points."""
    return profile.kernel_density(_panel_long(spark, data_dir, POLLUTANTS), 512, 1.2)


def bivariate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, r, means and least-squares line for every weather feature and pollutant pair."""
    panel = RunFolder(spark, "bivariate_stats").write(inputs.panel(spark, data_dir), "panel")
    return pair_sums(panel, WEATHER_VARIABLES, POLLUTANTS)


def hexbin_counts(spark: SparkSession, data_dir: str, bins: int = 60) -> DataFrame:
    """Row counts per hexagonal cell of each pollutant against each weather variable."""
    p = inputs.panel(spark, data_dir)
    parts = [profile.hexbin_counts(p, target, WEATHER_VARIABLES, bins) for target in POLLUTANTS]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


_PANEL_LONG = """long AS (
    SELECT variable, value FROM panel UNPIVOT INCLUDE NULLS (value FOR variable IN ({cols}))
)"""


def _long_cte(cols):
    return _PANEL_LONG.format(cols=", ".join(cols))


COLUMN_SUMMARY_SQL = with_ctes(
    CLEAN_READINGS_CTE,
    DAILY_WEATHER_CTE,
    PANEL_CTE,
    _long_cte(["no2", "o3", "pm10", *WEATHER_VARS]),
    body="""SELECT variable, count(value) AS n, count(*) - count(value) AS n_missing, min(value) AS min,
        quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, avg(value) AS mean,
        quantile_cont(value, 0.75) AS q3, max(value) AS max,
        CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS sd
    FROM long GROUP BY variable""",
)

OUTCOME_SUMMARY_TABLE_SQL = with_ctes(
    CLEAN_READINGS_CTE,
    DAILY_WEATHER_CTE,
    PANEL_CTE,
    body="""SELECT statistic, round_even(no2, 1) AS no2, round_even(o3, 1) AS o3, round_even(pm10, 1) AS pm10 FROM (
        SELECT 1 AS o, 'Mean' AS statistic, avg(no2) AS no2, avg(o3) AS o3, avg(pm10) AS pm10 FROM panel
        UNION ALL SELECT 2, 'SD', stddev_samp(no2), stddev_samp(o3), stddev_samp(pm10) FROM panel
        UNION ALL SELECT 3, 'Min', min(no2), min(o3), min(pm10) FROM panel
        UNION ALL SELECT 4, 'Q1', quantile_cont(no2, 0.25), quantile_cont(o3, 0.25), quantile_cont(pm10, 0.25) FROM panel
        UNION ALL SELECT 5, 'Median', quantile_cont(no2, 0.5), quantile_cont(o3, 0.5), quantile_cont(pm10, 0.5) FROM panel
        UNION ALL SELECT 6, 'Q3', quantile_cont(no2, 0.75), quantile_cont(o3, 0.75), quantile_cont(pm10, 0.75) FROM panel
        UNION ALL SELECT 7, 'Max', max(no2), max(o3), max(pm10) FROM panel) ORDER BY o""",
)

HISTOGRAM_FIXED_SQL = with_ctes(
    CLEAN_READINGS_CTE,
    DAILY_WEATHER_CTE,
    PANEL_CTE,
    _long_cte(["no2", "o3", "pm10", *WEATHER_VARS]),
    """rng AS (SELECT variable, min(value) AS lo, max(value) AS hi FROM long WHERE value IS NOT NULL GROUP BY variable)""",
    """binned AS (
        SELECT l.variable, CASE WHEN r.hi = r.lo THEN 1
            ELSE least(30, CAST(floor((l.value - r.lo) / ((r.hi - r.lo) / 30)) AS INTEGER) + 1) END AS bin
        FROM long l JOIN rng r USING (variable) WHERE l.value IS NOT NULL)""",
    body="""SELECT r.variable, CAST(b.bin AS INTEGER) AS bin, r.lo + (b.bin - 1) * (r.hi - r.lo) / 30 AS lo,
        CASE WHEN b.bin = 30 THEN r.hi ELSE r.lo + b.bin * (r.hi - r.lo) / 30 END AS hi, count(x.bin) AS count
    FROM rng r CROSS JOIN range(1, 31) b(bin) LEFT JOIN binned x ON x.variable = r.variable AND x.bin = b.bin
    GROUP BY r.variable, b.bin, r.lo, r.hi""",
)

HISTOGRAM_FD_SQL = with_ctes(
    CLEAN_READINGS_CTE,
    DAILY_WEATHER_CTE,
    PANEL_CTE,
    _long_cte(["no2", "o3", "pm10"]),
    """st AS (
        SELECT variable, count(value) AS n, min(value) AS lo, max(value) AS hi,
            2 * (quantile_cont(value, 0.75) - quantile_cont(value, 0.25)) / pow(count(value), 1.0 / 3) AS w0
        FROM long WHERE value IS NOT NULL GROUP BY variable)""",
    """wd AS (SELECT variable, n, CASE WHEN w0 > 0 THEN w0 WHEN (hi - lo) / 30 > 0 THEN (hi - lo) / 30 ELSE 1.0 END AS w FROM st)""",
    body="""SELECT l.variable, ceil(l.value / wd.w - 0.5) * wd.w AS center, count(*) AS count,
        count(*) / (wd.n * wd.w) AS density
    FROM long l JOIN wd USING (variable) WHERE l.value IS NOT NULL
    GROUP BY l.variable, ceil(l.value / wd.w - 0.5), wd.w, wd.n""",
)

BIVARIATE_STATS_SQL = with_ctes(
    CLEAN_READINGS_CTE,
    DAILY_WEATHER_CTE,
    PANEL_CTE,
    """pairs AS ("""
    + "\n        UNION ALL ".join(
        f"SELECT '{f}' AS feature, '{t}' AS target, {f} AS x, {t} AS y FROM panel" for f in WEATHER_VARS for t in ["no2", "o3", "pm10"]
    )
    + ")",
    body="""SELECT feature, target, count(*) AS n,
        CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN covar_pop(x, y) / sqrt(var_pop(x) * var_pop(y)) END AS r,
        avg(x) AS mean_x, avg(y) AS mean_y,
        CASE WHEN var_pop(x) > 0 THEN covar_pop(x, y) / var_pop(x) END AS slope,
        avg(y) - CASE WHEN var_pop(x) > 0 THEN covar_pop(x, y) / var_pop(x) END * avg(x) AS intercept
    FROM pairs WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY feature, target""",
)

KERNEL_DENSITY_SQL = with_ctes(
    CLEAN_READINGS_CTE,
    DAILY_WEATHER_CTE,
    PANEL_CTE,
    _long_cte(["no2", "o3", "pm10"]),
    """st AS (
        SELECT variable, count(value) AS n, min(value) AS lo, max(value) AS hi, stddev_samp(value) AS sd,
            quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr
        FROM long WHERE value IS NOT NULL GROUP BY variable)""",
    """bw AS (SELECT *, 1.2 * 0.9 * CASE WHEN least(sd, iqr / 1.34) > 0 THEN least(sd, iqr / 1.34) ELSE sd END
        * pow(n, -0.2) AS h FROM st)""",
    """grid AS (SELECT variable, n, h, CAST(p.i AS INTEGER) AS point, lo - 3 * h + p.i * (hi - lo + 6 * h) / 511 AS x
        FROM bw CROSS JOIN range(0, 512) p(i))""",
    body="""SELECT g.variable, g.point, g.x, sum(exp(-0.5 * ((g.x - l.value) / g.h) ** 2) / sqrt(2 * pi())) / (g.n * g.h) AS density
    FROM grid g JOIN long l ON l.variable = g.variable AND l.value IS NOT NULL
    GROUP BY g.variable, g.point, g.x, g.n, g.h""",
)
