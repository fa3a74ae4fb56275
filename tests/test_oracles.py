"""Each job with reference SQL must return the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from conftest import assert_same, duck_for, scale_dir
from panelkit.plans import features, forecast, profiling, readings, static, weather

CASES = {
    "ingest_pollutant_readings": (readings.ingest_pollutant_readings, readings.INGEST_POLLUTANT_READINGS_SQL),
    "quarantine_pollutant_rows": (readings.quarantine_pollutant_rows, readings.QUARANTINE_POLLUTANT_ROWS_SQL),
    "upsert_pollutant_corrections": (readings.upsert_pollutant_corrections, readings.UPSERT_POLLUTANT_CORRECTIONS_SQL),
    "value_counts": (readings.value_counts, readings.VALUE_COUNTS_SQL),
    "calendar_dummies": (readings.calendar_dummies, readings.CALENDAR_DUMMIES_SQL),
    "replace_rare_values": (readings.replace_rare_values, readings.REPLACE_RARE_VALUES_SQL),
    "target_encode_apply": (readings.target_encode_apply, readings.TARGET_ENCODE_APPLY_SQL),
    "column_null_profile": (readings.column_null_profile, readings.COLUMN_NULL_PROFILE_SQL),
    "compare_distributions_imputation": (readings.compare_distributions_imputation, readings.COMPARE_DISTRIBUTIONS_IMPUTATION_SQL),
    "exp_smoothing_fixed_alpha": (forecast.exp_smoothing_fixed_alpha, forecast.EXP_SMOOTHING_FIXED_ALPHA_SQL),
    "lag_smoothed_features": (forecast.lag_smoothed_features, forecast.LAG_SMOOTHED_FEATURES_SQL),
    "predict_residuals": (forecast.predict_residuals, forecast.PREDICT_RESIDUALS_SQL),
    "smoothed_forecast_worst_communes": (forecast.smoothed_forecast_worst_communes, forecast.WORST_COMMUNES_SQL),
    "regression_metrics": (forecast.regression_metrics, forecast.REGRESSION_METRICS_SQL),
    "error_quantiles": (forecast.error_quantiles, forecast.ERROR_QUANTILES_SQL),
    "residual_trend": (forecast.residual_trend, forecast.RESIDUAL_TREND_SQL),
    "error_cdf": (forecast.error_cdf, forecast.ERROR_CDF_SQL),
    "explode_weather_responses": (weather.explode_weather_responses, weather.EXPLODE_WEATHER_RESPONSES_SQL),
    "weather_batch_resume": (weather.weather_batch_resume, weather.WEATHER_BATCH_RESUME_SQL),
    "daily_panel_join": (weather.daily_panel_join, weather.DAILY_PANEL_JOIN_SQL),
    "column_summary": (profiling.column_summary, profiling.COLUMN_SUMMARY_SQL),
    "outcome_summary_table": (profiling.outcome_summary_table, profiling.OUTCOME_SUMMARY_TABLE_SQL),
    "histogram_fd": (profiling.histogram_fd, profiling.HISTOGRAM_FD_SQL),
    "histogram_fixed": (profiling.histogram_fixed, profiling.HISTOGRAM_FIXED_SQL),
    "kernel_density": (profiling.kernel_density, profiling.KERNEL_DENSITY_SQL),
    "bivariate_stats": (profiling.bivariate_stats, profiling.BIVARIATE_STATS_SQL),
    "land_cover_profile": (static.land_cover_profile, static.LAND_COVER_PROFILE_SQL),
    "energy_sector_pivot": (static.energy_sector_pivot, static.ENERGY_SECTOR_PIVOT_SQL),
    "transport_profile": (static.transport_profile, static.TRANSPORT_PROFILE_SQL),
    "commune_centroids": (static.commune_centroids, static.COMMUNE_CENTROIDS_SQL),
    "row_null_profile": (features.row_null_profile, features.ROW_NULL_PROFILE_SQL),
    "missing_flags": (features.missing_flags, features.MISSING_FLAGS_SQL),
    "standardize_columns": (features.standardize_columns, features.STANDARDIZE_COLUMNS_SQL),
    "median_impute": (features.median_impute, features.MEDIAN_IMPUTE_SQL),
    "yeo_johnson_apply": (features.yeo_johnson_apply, features.YEO_JOHNSON_APPLY_SQL),
    "land_gap_flag_fill": (features.land_gap_flag_fill, features.LAND_GAP_FLAG_FILL_SQL),
    "flag_counts": (features.flag_counts, features.FLAG_COUNTS_SQL),
    "drop_sparse_columns": (features.drop_sparse_columns, features.DROP_SPARSE_COLUMNS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    job, sql = CASES[name]
    data_dir = scale_dir(scale)
    assert_same(job(spark, data_dir), duck_for(data_dir), sql)


@pytest.mark.parametrize("name", sorted(name for name, (job, _) in CASES.items() if job.__module__ == forecast.__name__))
def test_forecasts_over_complete_series(spark, name):
    """The smallest tables have communes without a missing day."""
    job, sql = CASES[name]
    data_dir = scale_dir("sf0.001")
    found = job(spark, data_dir).cache()
    assert found.count() > 0
    assert_same(found, duck_for(data_dir), sql)
