"""Landed weather downloads: one record per location and download, one array per variable.

Element i of every array belongs to the instant ``start_s + i*step_s`` (below
``end_s``); its UTC calendar day is the row's date. When a location was
downloaded more than once, each day takes the values of the latest download
that covers it. That choice is a ``max`` over ``(fetched_at, values)``, an
associative aggregate, so it is combined map-side, merges streamed batches,
and is unaffected by exact repeats.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.text import utc_day
from panelkit.sources.tables import WEATHER_VARIABLES


def explode_downloads(
    responses: DataFrame, key: str = "ninsee", variables: Sequence[str] = WEATHER_VARIABLES, extra: Sequence[str] = ()
) -> DataFrame:
    """One row per (download, covered day): key, date, fetched_at, extra columns and the variables."""
    zipped = F.arrays_zip(*[F.col(v) for v in variables])
    exploded = responses.select(
        key, "fetched_at", "start_s", "end_s", "step_s", *extra, F.posexplode(zipped).alias("_i", "_v")
    )
    instant = F.col("start_s") + F.col("_i") * F.col("step_s")
    return exploded.filter(instant < F.col("end_s")).select(
        key,
        utc_day(instant).alias("date"),
        "fetched_at",
        *extra,
        *[F.col("_v")[v].alias(v) for v in variables],
    )


def latest_per_day(
    rows: DataFrame, key: str = "ninsee", variables: Sequence[str] = WEATHER_VARIABLES, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Keep, per (key, date), the values of the download with the latest fetched_at."""
    best = F.max(F.struct("fetched_at", *variables)).alias("_b")
    return rows.groupBy(*extra_keys, key, "date").agg(best).select(
        *extra_keys, key, "date", F.col("_b.fetched_at").alias("fetched_at"), *[F.col(f"_b.{v}").alias(v) for v in variables]
    )


def daily_weather(responses: DataFrame, key: str = "ninsee") -> DataFrame:
    """One row per (ninsee, date) covered by any download, from the latest covering download."""
    return latest_per_day(explode_downloads(responses, key), key)
