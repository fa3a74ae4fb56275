"""Smoothed-history forecast jobs: features, residuals and error diagnostics.

The forecast of a pollutant for a commune and day is its one-step-ahead
exponentially smoothed value (weight 0.3). These jobs build the smoothed
features, score the forecast and summarise where and how it errs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators import diagnostics as diag
from panelkit.operators.replay import forecast_from_arrivals
from panelkit.operators.timeseries import fit_smoothing_weights, smooth_and_lag
from panelkit.plans import inputs
from panelkit.plans.sql_fragments import CLEAN_READINGS_CTE, HISTORY_CTE, SMOOTHED_CTE, with_ctes
from panelkit.sources.pollutants import accepted_rows
from panelkit.sources.tables import POLLUTANTS, WEATHER_VARIABLES, read_table

KEYS = ["ninsee", "date"]


def exp_smoothing_fixed_alpha(spark: SparkSession, data_dir: str, alpha: float = 0.3) -> DataFrame:
    """Each clean reading with its pollutants smoothed per commune at a fixed weight."""
    r = inputs.readings(spark, data_dir).select(*KEYS, *POLLUTANTS)
    return smooth_and_lag(r, "ninsee", "date", POLLUTANTS, alpha=alpha)


def exp_smoothing_fitted_alpha(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per commune and series, the smoothing weight that minimises one-step-ahead squared error.

    Pollutant series come from the clean readings; weather series from the
    daily panel (days with a reading and complete weather).
    """
    r = inputs.readings(spark, data_dir).select(*KEYS, *POLLUTANTS)
    p = inputs.panel(spark, data_dir).select(*KEYS, *WEATHER_VARIABLES)
    return fit_smoothing_weights(r, "ninsee", "date", POLLUTANTS).unionByName(
        fit_smoothing_weights(p, "ninsee", "date", WEATHER_VARIABLES)
    )


def lag_smoothed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed pollutants with one- and two-row lags, each commune's warm-up rows dropped."""
    cols = [f"smoothed_{p}{s}" for p in POLLUTANTS for s in ("", "_l2", "_l3")]
    return inputs.forecast_features(spark, data_dir).select(*KEYS, *cols)


def predict_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per forecast row: actual NO2, smoothed prediction, residual and absolute error."""
    return inputs.forecast_rows(spark, data_dir, "no2")


def smoothed_forecast_worst_communes(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k communes with the highest mean absolute NO2 forecast error; rank 1 is worst."""
    return diag.worst_entities(inputs.forecast_rows(spark, data_dir, "no2"), "ninsee", k)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, MAE, R squared, mean residual and target sd of the forecast, per pollutant.

    All pollutants are scored in one pass: rows are stacked as (target,
    actual, predicted) and aggregated by target.
    """
    feats = inputs.forecast_features(spark, data_dir)
    stacked = feats.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(p).alias("target"), F.col(p).alias("a"), F.col(f"smoothed_{p}").alias("p"))
                    for p in POLLUTANTS
                ]
            )
        )
    )
    pred = diag.residual_rows(stacked, ["target"], "a", "p")
    return diag.regression_metrics(pred, ["target"]).select(
        "target", "n", "rmse", "mae", "r2", "mean_residual", "sd_actual"
    )


def error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median, 90th and 95th percentile of absolute NO2 forecast error."""
    return diag.error_quantiles(inputs.forecast_rows(spark, data_dir, "no2"))


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50/90/95/99th percentiles of absolute error, rank error at most n/10000."""
    return diag.approx_error_quantiles(inputs.forecast_rows(spark, data_dir, "no2"))


def residual_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centred rolling mean of residuals ordered by prediction (window n // 50 rows)."""
    return diag.residual_trend(inputs.forecast_rows(spark, data_dir, "no2"), KEYS)


def error_cdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empirical distribution of absolute error: position / n in (error, ninsee, date) order."""
    return diag.error_cdf(inputs.forecast_rows(spark, data_dir, "no2"), KEYS)


def forecast_from_arrived_readings(spark: SparkSession, data_dir: str, alpha: float = inputs.FORECAST_ALPHA) -> DataFrame:
    """The NO2 forecast for every clean reading as it would have run that morning, from readings that had arrived."""
    return forecast_from_arrivals(accepted_rows(read_table(spark, data_dir, "pollutant_daily")), "no2", alpha)


EXP_SMOOTHING_FIXED_ALPHA_SQL = with_ctes(
    CLEAN_READINGS_CTE,
    SMOOTHED_CTE,
    body="SELECT ninsee, date, no2, o3, pm10, smoothed_no2, smoothed_o3, smoothed_pm10 FROM smoothed",
)

LAG_SMOOTHED_FEATURES_SQL = with_ctes(
    CLEAN_READINGS_CTE,
    HISTORY_CTE,
    body="""SELECT ninsee, date, smoothed_no2, smoothed_no2_l2, smoothed_no2_l3, smoothed_o3, smoothed_o3_l2,
        smoothed_o3_l3, smoothed_pm10, smoothed_pm10_l2, smoothed_pm10_l3 FROM features""",
)

PREDICT_RESIDUALS_SQL = with_ctes(
    CLEAN_READINGS_CTE, HISTORY_CTE, body="SELECT ninsee, date, actual, predicted, residual, abs_error FROM forecast"
)

WORST_COMMUNES_SQL = with_ctes(
    CLEAN_READINGS_CTE,
    HISTORY_CTE,
    body="""SELECT CAST(row_number() OVER (ORDER BY mae DESC, ninsee) AS INTEGER) AS rank, ninsee, n_rows, mae, mean_residual
    FROM (SELECT ninsee, count(*) AS n_rows, avg(abs_error) AS mae, avg(residual) AS mean_residual
          FROM forecast GROUP BY ninsee)
    ORDER BY mae DESC, ninsee LIMIT 20""",
)

REGRESSION_METRICS_SQL = with_ctes(
    CLEAN_READINGS_CTE,
    HISTORY_CTE,
    body="""SELECT target, count(*) AS n, sqrt(avg(r * r)) AS rmse, avg(abs(r)) AS mae,
        CASE WHEN var_pop(a) * count(*) > 0 THEN 1 - sum(r * r) / (var_pop(a) * count(*)) END AS r2,
        avg(r) AS mean_residual, stddev_samp(a) AS sd_actual
    FROM (
        SELECT 'no2' AS target, no2 AS a, no2 - smoothed_no2 AS r FROM features WHERE no2 IS NOT NULL AND smoothed_no2 IS NOT NULL
        UNION ALL
        SELECT 'o3', o3, o3 - smoothed_o3 FROM features WHERE o3 IS NOT NULL AND smoothed_o3 IS NOT NULL
        UNION ALL
        SELECT 'pm10', pm10, pm10 - smoothed_pm10 FROM features WHERE pm10 IS NOT NULL AND smoothed_pm10 IS NOT NULL
    ) GROUP BY target""",
)

ERROR_QUANTILES_SQL = with_ctes(
    CLEAN_READINGS_CTE,
    HISTORY_CTE,
    body="""SELECT 0.5 AS prob, quantile_cont(abs_error, 0.5) AS abs_error_quantile FROM forecast
    UNION ALL SELECT 0.9, quantile_cont(abs_error, 0.9) FROM forecast
    UNION ALL SELECT 0.95, quantile_cont(abs_error, 0.95) FROM forecast""",
)

ERROR_CDF_SQL = with_ctes(
    CLEAN_READINGS_CTE,
    HISTORY_CTE,
    body="""SELECT ninsee, date, abs_error, row_number() OVER (ORDER BY abs_error, ninsee, date) AS position,
        row_number() OVER (ORDER BY abs_error, ninsee, date) / count(*) OVER () AS cdf FROM forecast""",
)

RESIDUAL_TREND_SQL = with_ctes(
    CLEAN_READINGS_CTE,
    HISTORY_CTE,
    """ordered AS (
        SELECT *, row_number() OVER (ORDER BY predicted, ninsee, date) AS pos, count(*) OVER () AS n,
            greatest(1, count(*) OVER () // 50) AS w
        FROM forecast
    )""",
    """cums AS (
        SELECT pos, sum(residual) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
        FROM ordered
    )""",
    body="""SELECT o.ninsee, o.date, o.predicted, o.residual,
        CASE WHEN o.pos - o.w // 2 >= 1 AND o.pos + (o.w - 1) // 2 <= o.n
             THEN (hi.cum - coalesce(lo.cum, 0)) / o.w END AS trend
    FROM ordered o
    LEFT JOIN cums hi ON hi.pos = o.pos + (o.w - 1) // 2
    LEFT JOIN cums lo ON lo.pos = o.pos - o.w // 2 - 1""",
)
