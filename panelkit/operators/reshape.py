"""Grouped reductions and reshaping: sums, means, shares, pivots and unpivots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.operators.profile import null_profile


def group_sum(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Sums per group skipping nulls; an all-null group gives 0 (partial aggregation before the shuffle)."""
    return df.groupBy(*keys).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in cols])


def group_mean_ignoring(df: DataFrame, keys: Sequence[str], col: str, ignore=0) -> DataFrame:
    """Mean per group treating ``ignore`` (e.g. 0 = unknown height) as missing."""
    return df.groupBy(*keys).agg(F.avg(F.nullif(F.col(col), F.lit(ignore))).alias(col))


def area_weighted_shares(df: DataFrame, key: str, area: str, total_area: str, pct_cols: Sequence[str]) -> DataFrame:
    """Percent-of-unit columns to areas, summed per entity and divided by the entity's own area.

    Adds ``share_sum`` (propagating nulls) as the coverage check.
    """
    g = df.groupBy(key).agg(
        F.max(total_area).alias("_total"),
        *[F.coalesce(F.sum(F.col(c) / 100 * F.col(area)), F.lit(0.0)).alias(f"_a_{c}") for c in pct_cols],
    )
    shares = [F.try_divide(F.col(f"_a_{c}"), F.col("_total")).alias(f"share_{c}") for c in pct_cols]
    out = g.select(key, F.col("_total").alias(total_area), *shares)
    total = F.col(f"share_{pct_cols[0]}")
    for c in pct_cols[1:]:
        total = total + F.col(f"share_{c}")
    return out.withColumn("share_sum", total)


def pivot_with_totals(df: DataFrame, key: str, category: str, measures: Sequence[str], categories: Sequence[str]) -> DataFrame:
    """One ``<measure>_<category>`` column per category and measure plus ``<measure>_total``.

    A single aggregation with conditional sums (no separate pivot shuffle):
    a category present only with nulls gives 0, an absent category null.
    """
    aggs = []
    for m in measures:
        for c in categories:
            present = F.count_if(F.col(category) == c) > 0
            aggs.append(F.when(present, F.coalesce(F.sum(F.when(F.col(category) == c, F.col(m))), F.lit(0))).alias(f"{m}_{c}"))
    g = df.groupBy(key).agg(*aggs)
    totals = []
    for m in measures:
        t = F.lit(0)
        for c in categories:
            t = t + F.coalesce(F.col(f"{m}_{c}"), F.lit(0))
        totals.append(t.alias(f"{m}_total"))
    return g.select("*", *totals)


def unpivot(df: DataFrame, ids: Sequence[str], cols: Sequence[str], name: str = "Variable", value: str = "Value") -> DataFrame:
    """Wide to long, keeping nulls."""
    return df.unpivot(list(ids), list(cols), name, value)


def drop_sparse_columns(df: DataFrame, max_fraction: float = 0.2, keep: Sequence[str] = ()) -> DataFrame:
    """Drop columns whose null fraction is strictly above the limit (counted, one aggregation)."""
    prof = {r["column_name"]: r["n_missing"] for r in null_profile(df).collect()}
    rows = df.count()
    cols = [c for c in df.columns if c in keep or prof.get(c, 0) <= max_fraction * rows + 1e-9]
    return df.select(*[F.col(f"`{c}`") for c in cols])


def triage_columns(df: DataFrame, threshold_pct: float = 15.0) -> DataFrame:
    """Label each column complete (0% null), impute (below the threshold) or drop (at or above)."""
    prof = null_profile(df)
    label = F.when(F.col("pct_missing") == 0, "complete").when(F.col("pct_missing") < threshold_pct, "impute").otherwise("drop")
    return prof.select("column_name", "pct_missing", label.alias("label"))


def flag_counts(df: DataFrame, flag: str) -> DataFrame:
    """Rows with the 0/1 flag set and unset."""
    return df.agg(
        F.coalesce(F.sum(F.col(flag)), F.lit(0)).cast("long").alias("n_flagged"),
        (F.count(F.lit(1)) - F.coalesce(F.sum(F.col(flag)), F.lit(0))).cast("long").alias("n_unflagged"),
    )
