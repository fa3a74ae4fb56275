"""Streaming versions of the ingestion jobs: readings and weather arriving over time.

Each job lands the delivered table as arrival files in two waves: the stream
processes what has landed and stops, the second wave lands, and the stream
restarts from the same checkpoint. The compacted current table is returned.
Because every aggregation is a ``max`` over a struct, the final table equals
the batch job's result whatever the micro-batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.plans.sql_fragments import CLEAN_READINGS_CTE, with_ctes
from panelkit.session import RunFolder
from panelkit.sources.pollutants import READING_COLUMNS, accepted_rows, current_readings
from panelkit.sources.tables import POLLUTANTS, SCHEMAS, WEATHER_VARIABLES, read_table
from panelkit.sources.weather import explode_downloads, latest_per_day
from panelkit.streaming.upsert import arrival_waves, compact, land_files, run_upsert_stream

READING_VALUES = ["no2", "o3", "pm10", "received_at"]
WEATHER_VALUES = ["fetched_at", *WEATHER_VARIABLES]


def _stream_in_waves(spark, run, table, data_dir, order, transform, on_batch=None):
    """Land wave 1, stream it, stop; land wave 2, restart from the checkpoint."""
    landing = run.table("landing")
    for i, wave in enumerate(arrival_waves(read_table(spark, data_dir, table), order)):
        land_files(wave, order, f"{landing}/wave={i:03d}")
        run_upsert_stream(
            spark, landing, SCHEMAS[table], transform, run.table("changes"), run.table("checkpoint"), on_batch=on_batch
        )


def stream_pollutant_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current reading per commune and day, maintained while rows stream in received order.

    Invalid rows are dropped; no reading is discarded for lateness, so the state keeps
    one entry per key (in the RocksDB store). The sink is upserted per micro-batch and survives a stop and restart.
    """
    run = RunFolder(spark, "stream_pollutant_latest")
    _stream_in_waves(spark, run, "pollutant_daily", data_dir, "received_at", lambda s: current_readings(accepted_rows(s)))
    keys = ["ninsee", "date"]
    return compact(spark, run.table("changes"), run.table("current"), keys, READING_VALUES).select(*READING_COLUMNS)


def _department_state_update(key, batches, state):
    """Fold new readings of one (department, day) into the per-commune current readings
    kept in state, and emit the group's means.

    The state holds one entry per commune of the department (bounded by the
    department's communes, not by rows). A commune's entry is replaced only by
    a reading that wins the current-reading order: later ``received_at``, ties
    by larger no2, o3, pm10 with nulls lowest.
    """
    import math

    import pandas as pd

    def order_key(rec):
        def v(x):
            return (0, 0.0) if x is None or (isinstance(x, float) and math.isnan(x)) else (1, float(x))

        return (rec[0], v(rec[1]), v(rec[2]), v(rec[3]))

    current = {}
    if state.exists:
        (codes, recv, no2, o3, pm10) = state.get
        for c, r, a, b, d in zip(codes, recv, no2, o3, pm10):
            current[c] = (r, a, b, d)
    for pdf in batches:
        for c, r, a, b, d in zip(pdf["ninsee"], pdf["received_at_us"], pdf["no2"], pdf["o3"], pdf["pm10"]):
            rec = (int(r), None if pd.isna(a) else float(a), None if pd.isna(b) else float(b), None if pd.isna(d) else float(d))
            if c not in current or order_key(rec) > order_key(current[c]):
                current[c] = rec
    codes = sorted(current)
    state.update((
        codes,
        [current[c][0] for c in codes],
        [current[c][1] for c in codes],
        [current[c][2] for c in codes],
        [current[c][3] for c in codes],
    ))

    def mean(i):
        vals = [current[c][i] for c in codes if current[c][i] is not None]
        return sum(vals) / len(vals) if vals else None

    yield pd.DataFrame(
        {
            "department": [key[0]],
            "date": [key[1]],
            "no2_mean": [mean(1)],
            "o3_mean": [mean(2)],
            "pm10_mean": [mean(3)],
            "n_communes": [len(codes)],
        }
    )


def stream_department_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean concentration per department, kept current as readings stream in.

    One stateful operator (``applyInPandasWithState``) keyed by (department,
    day) keeps each commune's current reading, so a correction replaces the
    earlier value in the mean; each micro-batch emits the groups it touched,
    which are upserted into the change log.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    run = RunFolder(spark, "stream_department_daily_means")
    out_schema = "department string, date date, no2_mean double, o3_mean double, pm10_mean double, n_communes bigint"
    state_schema = (
        "codes array<string>, received array<bigint>, no2 array<double>, o3 array<double>, pm10 array<double>"
    )

    def transform(stream):
        rows = accepted_rows(stream).select(
            F.substring("ninsee", 1, 2).alias("department"),
            "date",
            "ninsee",
            F.unix_micros("received_at").alias("received_at_us"),
            *POLLUTANTS,
        )
        return rows.groupBy("department", "date").applyInPandasWithState(
            _department_state_update, out_schema, state_schema, "update", GroupStateTimeout.NoTimeout
        )

    _stream_in_waves(spark, run, "pollutant_daily", data_dir, "received_at", transform)
    cols = ["no2_mean", "o3_mean", "pm10_mean", "n_communes"]
    return compact(spark, run.table("changes"), run.table("current_means"), ["department", "date"], cols).select(
        "department", "date", *cols
    )


def stream_weather_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily weather kept current as downloads land in fetch order.

    Each download is exploded to its days; per commune and day the latest
    download's values win, and days a download does not cover keep earlier
    values. The sink survives a stop and restart.
    """
    run = RunFolder(spark, "stream_weather_responses")

    def transform(stream):
        return latest_per_day(explode_downloads(stream))

    _stream_in_waves(spark, run, "weather_responses", data_dir, "fetched_at", transform)
    keys = ["ninsee", "date"]
    return compact(spark, run.table("changes"), run.table("current"), keys, WEATHER_VALUES).select(*keys, *WEATHER_VALUES)


DEPARTMENT_DAILY_MEANS_SQL = with_ctes(
    CLEAN_READINGS_CTE,
    body="""SELECT substr(ninsee, 1, 2) AS department, date, avg(no2) AS no2_mean, avg(o3) AS o3_mean,
        avg(pm10) AS pm10_mean, count(*) AS n_communes FROM clean GROUP BY 1, 2""",
)
