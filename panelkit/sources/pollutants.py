"""Cleaning of the raw daily pollutant feed.

A raw row is *rejected* when its trimmed commune code is empty or a roll-up
code, or when its date is not a valid ``d/m/yyyy`` day. Accepted rows are
reduced to one *current reading* per (commune, day): the row with the latest
``received_at``, ties going to the largest no2, then o3, then pm10 with nulls
lowest. That rule is a ``max`` over a struct, so it is an associative
aggregate: Spark combines it map-side before the shuffle (a hot commune never
lands whole in one task), and the same rule merges streamed micro-batches and
late corrections.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.text import ROLLUP_CODES, nan_to_null, parse_dmy_date, strip_ws

READING_COLUMNS = ["ninsee", "date", "no2", "o3", "pm10", "received_at"]


def rejection_reason(code: Column, day: Column) -> Column:
    """First reason that applies, or null for an accepted row."""
    return (
        F.when(F.coalesce(code, F.lit("")) == "", F.lit("empty_code"))
        .when(code.isin(ROLLUP_CODES), F.lit("rollup_code"))
        .when(day.isNull(), F.lit("bad_date"))
    )


def tag_rows(raw: DataFrame) -> DataFrame:
    """Raw rows with the trimmed code, parsed day, NaN-free values and a rejection reason."""
    code = strip_ws("ninsee")
    day = parse_dmy_date("date")
    return raw.select(
        F.col("date").alias("raw_date"),
        F.col("ninsee").alias("raw_ninsee"),
        code.alias("ninsee"),
        day.alias("date"),
        nan_to_null("no2").alias("no2"),
        nan_to_null("o3").alias("o3"),
        nan_to_null("pm10").alias("pm10"),
        "received_at",
        rejection_reason(code, day).alias("reason"),
    )


def accepted_rows(raw: DataFrame) -> DataFrame:
    """Rows that may enter the clean table, with cleaned columns only."""
    return tag_rows(raw).filter(F.col("reason").isNull()).select(*READING_COLUMNS)


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """Every rejected raw row (repeats kept) with its raw text and the reason."""
    return (
        tag_rows(raw)
        .filter(F.col("reason").isNotNull())
        .select(F.col("raw_date").alias("date"), F.col("raw_ninsee").alias("ninsee"), "reason", "received_at")
    )


def version_struct() -> Column:
    """Ordering key of a reading; ``max`` of it picks the current version."""
    return F.struct("received_at", "no2", "o3", "pm10")


def current_readings(rows: DataFrame, with_versions: bool = False) -> DataFrame:
    """Reduce accepted rows (or earlier current readings) to one row per (ninsee, date)."""
    aggs = [F.max(version_struct()).alias("cur")]
    if with_versions:
        aggs.append(F.count_distinct(version_struct()).alias("n_versions"))
    out = rows.groupBy("ninsee", "date").agg(*aggs)
    cols = [
        "ninsee",
        "date",
        F.col("cur.no2").alias("no2"),
        F.col("cur.o3").alias("o3"),
        F.col("cur.pm10").alias("pm10"),
        F.col("cur.received_at").alias("received_at"),
    ]
    if with_versions:
        cols.append("n_versions")
    return out.select(*cols)


def clean_readings(raw: DataFrame) -> DataFrame:
    """One current reading per commune and day, with the number of distinct versions seen."""
    return current_readings(accepted_rows(raw), with_versions=True)


def merge_readings(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert: new keys are inserted, a key changes only for a later (or tie-winning) reading.

    Because the current-reading rule is a max over a struct, merging is the same
    aggregate over the union, so merging the same batch twice changes nothing.
    """
    cols = READING_COLUMNS
    return current_readings(existing.select(*cols).unionByName(incoming.select(*cols)))
