"""Derived inputs shared by several jobs, built lazily from the delivered tables.

Each job reads only the tables it needs; Catalyst prunes the columns a job
does not use and pushes its filters into the Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators.diagnostics import residual_rows
from panelkit.operators.timeseries import smooth_and_lag
from panelkit.sources.pollutants import accepted_rows, current_readings
from panelkit.sources.tables import POLLUTANTS, WEATHER_VARIABLES, read_table
from panelkit.sources.weather import daily_weather

FORECAST_ALPHA = 0.3
#: Rows at the start of a commune's history whose lags aren't complete.
WARMUP_ROWS = 3


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings: one current row per trimmed commune code and day.

    Downstream jobs do not need the version count, so this skips the distinct
    aggregate that ``clean_readings`` adds.
    """
    return current_readings(accepted_rows(read_table(spark, data_dir, "pollutant_daily")))


def weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily weather from the latest download covering each commune and day."""
    return daily_weather(read_table(spark, data_dir, "weather_responses"))


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings joined to daily weather, keeping days whose 11 values are all present.

    Both sides come out of aggregations hash-partitioned on (ninsee, date), so
    the join reuses that partitioning instead of shuffling again.
    """
    complete = F.lit(True)
    for v in WEATHER_VARIABLES:
        complete = complete & F.col(v).isNotNull()
    w = weather(spark, data_dir).filter(complete).drop("fetched_at")
    r = readings(spark, data_dir).select("ninsee", "date", *POLLUTANTS)
    return r.join(w, ["ninsee", "date"], "inner").select("ninsee", "date", *POLLUTANTS, *WEATHER_VARIABLES)


def history_features(readings: DataFrame, alpha: float = FORECAST_ALPHA) -> DataFrame:
    """Clean readings with smoothed pollutants and their one- and two-row lags.

    A missing value carries the smoothed level forward. Each commune's first three
    rows are the warm-up and dropped, all others are kept.
    """
    rows = smooth_and_lag(readings.select("ninsee", "date", *POLLUTANTS), "ninsee", "date", POLLUTANTS, alpha=alpha, lags=(1, 2), gaps="carry", position="_position")
    return rows.filter(F.col("_position") > WARMUP_ROWS).drop("_position")


def forecast_features(spark: SparkSession, data_dir: str, alpha: float = FORECAST_ALPHA) -> DataFrame:
    """``history_features`` of all clean readings."""
    return history_features(readings(spark, data_dir), alpha)


def forecast_rows(spark: SparkSession, data_dir: str, target: str = "no2") -> DataFrame:
    """Smoothed-history forecast of one pollutant: actual, predicted, residual, abs_error."""
    feats = forecast_features(spark, data_dir)
    return residual_rows(feats, ["ninsee", "date"], target, f"smoothed_{target}")
