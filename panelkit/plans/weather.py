"""Jobs that turn landed weather downloads into daily weather and join it to the readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.plans import inputs
from panelkit.plans.sql_fragments import CLEAN_READINGS_CTE, DAILY_WEATHER_CTE, PANEL_CTE, WEATHER_VARS, with_ctes
from panelkit.session import RunFolder
from panelkit.sources.tables import POLLUTANTS, WEATHER_VARIABLES, read_table
from panelkit.sources.weather import explode_downloads, latest_per_day

WEATHER_COLUMNS = ["ninsee", "date", "fetched_at", *WEATHER_VARIABLES]
PANEL_COLUMNS = ["ninsee", "date", *POLLUTANTS, *WEATHER_VARIABLES]


def explode_weather_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily weather: one row per commune and covered day, from the latest download.

    The table is written (clustered by commune within each file) and read back.
    """
    run = RunFolder(spark, "explode_weather_responses")
    daily = inputs.weather(spark, data_dir).select(*WEATHER_COLUMNS)
    daily.sortWithinPartitions("ninsee", "date").write.parquet(run.table("daily_weather"))
    return spark.read.parquet(run.table("daily_weather")).select(*WEATHER_COLUMNS)


def write_weather_batches(
    responses: DataFrame, run: RunFolder, name: str, start_batch: int | None = None, stop_batch: int | None = None
) -> str:
    """Write daily weather for batches in [start_batch, stop_batch) into one partition per batch
    of the run's table ``name``; returns its path.

    Each batch is exploded from its own downloads only. Dynamic partition
    overwrite replaces exactly the batches being written, so rerunning a batch
    replaces it instead of appending duplicates, and untouched batches stay.
    The table lives in the job's own run folder, so only partitions this job
    wrote are ever replaced.
    """
    path = run.table(name)
    rows = responses
    if start_batch is not None:
        rows = rows.filter(F.col("batch_no") >= start_batch)
    if stop_batch is not None:
        rows = rows.filter(F.col("batch_no") < stop_batch)
    daily = latest_per_day(explode_downloads(rows, extra=["batch_no"]), extra_keys=["batch_no"])
    (
        daily.select("batch_no", "ninsee", "date", *WEATHER_VARIABLES)
        .sortWithinPartitions("batch_no", "ninsee", "date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_no")
        .parquet(path)
    )
    return path


def weather_batch_resume(spark: SparkSession, data_dir: str, start_batch: int | None = None) -> DataFrame:
    """Write daily weather batch by batch, stop, then resume from ``start_batch``.

    The first run writes batches below a stop point (the middle batch); the
    second run starts at ``start_batch`` (default: the batch just before the
    stop point, so one batch is written twice) and writes the rest. The
    stored table after both runs is returned.
    """
    responses = read_table(spark, data_dir, "weather_responses")
    # Batch numbers only: one small row per batch.
    bounds = responses.agg(F.min("batch_no").alias("lo"), F.max("batch_no").alias("hi")).first()
    if bounds["lo"] is None:
        return spark.createDataFrame([], "batch_no int, ninsee string, date date, " + ", ".join(f"{v} double" for v in WEATHER_VARIABLES))
    stop = (bounds["lo"] + bounds["hi"] + 1) // 2
    if start_batch is None:
        start_batch = max(bounds["lo"], stop - 1)
    start_batch = min(start_batch, stop)
    run = RunFolder(spark, "weather_batch_resume")
    path = write_weather_batches(responses, run, "daily_weather_batches", stop_batch=stop)
    write_weather_batches(responses, run, "daily_weather_batches", start_batch=start_batch)
    stored = spark.read.parquet(path)
    return stored.select(F.col("batch_no").cast("int"), "ninsee", "date", *WEATHER_VARIABLES)


def daily_panel_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings joined to daily weather on (ninsee, date), complete-weather days only.

    The panel is written, clustered by commune, and read back.
    """
    run = RunFolder(spark, "daily_panel_join")
    p = inputs.panel(spark, data_dir).select(*PANEL_COLUMNS)
    p.sortWithinPartitions("ninsee", "date").write.parquet(run.table("daily_panel"))
    return spark.read.parquet(run.table("daily_panel")).select(*PANEL_COLUMNS)


EXPLODE_WEATHER_RESPONSES_SQL = with_ctes(
    DAILY_WEATHER_CTE, body="SELECT ninsee, date, fetched_at, " + ", ".join(WEATHER_VARS) + " FROM weather"
)

DAILY_PANEL_JOIN_SQL = with_ctes(
    CLEAN_READINGS_CTE,
    DAILY_WEATHER_CTE,
    PANEL_CTE,
    body="SELECT * FROM panel",
)

WEATHER_BATCH_RESUME_SQL = with_ctes(
    r"""
bdl AS (SELECT DISTINCT * FROM weather_responses),
bx AS (
    SELECT batch_no, ninsee, fetched_at, start_s, step_s, i, """
    + ", ".join(f"{v}[i + 1] AS {v}" for v in WEATHER_VARS)
    + r"""
    FROM bdl, range(0, CAST((SELECT max(len(temperature_2m_mean)) FROM weather_responses) AS BIGINT)) AS t(i)
    WHERE i < len(temperature_2m_mean) AND start_s + i * step_s < end_s
),
br AS (
    SELECT *, row_number() OVER (PARTITION BY batch_no, ninsee, date ORDER BY fetched_at DESC) AS rn
    FROM (SELECT *, DATE '1970-01-01' + CAST(floor((start_s + i * step_s) / 86400) AS INTEGER) AS date FROM bx)
)""",
    body="SELECT CAST(batch_no AS INTEGER) AS batch_no, ninsee, date, " + ", ".join(WEATHER_VARS) + " FROM br WHERE rn = 1",
)
