"""Profiles of columns and rows: missing values, summaries, histograms, densities and pairs.

Each profile is the table behind a chart. Wide inputs are stacked into a long
``(variable, value)`` table once, so every variable is profiled by the same
grouped aggregation rather than one job per column.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.operators.ordering import exact_quantiles
from panelkit.operators.wide import bin_counts, column_quantiles, column_stats


def _missing(df: DataFrame, c: str) -> Column:
    dtype = df.schema[c].dataType
    miss = F.col(c).isNull()
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        miss = miss | F.isnan(c)
    return miss


def null_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Null count (NaN included for floating columns) and percentage per column, worst first.

    One aggregation pass over the table; the wide result row is unpivoted.
    """
    cols = list(cols or df.columns)
    wide = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(cols)],
    )
    long = wide.select(
        "_rows",
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("n_missing")) for i, c in enumerate(cols)])),
    )
    return long.select(
        "column_name",
        "n_missing",
        F.when(F.col("_rows") > 0, F.col("n_missing") * 100.0 / F.col("_rows")).alias("pct_missing"),
    )


def rank_worst_first(profile: DataFrame, value: str = "pct_missing", name: str = "column_name") -> DataFrame:
    """Add rank 1.. by value descending, ties by name; the profile has one row per column."""
    from pyspark.sql import Window

    # One row per column of a table: bounded by the schema width.
    w = Window.orderBy(F.col(value).desc(), F.col(name).asc())
    return profile.withColumn("rank", F.row_number().over(w))


def row_null_profile(df: DataFrame, key: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Percentage of null cells in each row, counting every listed column (the key included)."""
    cols = list(cols or df.columns)
    nulls = sum((F.col(c).isNull().cast("int") for c in cols), F.lit(0))
    return df.select(key, (nulls * 100.0 / len(cols)).alias("pct_missing"))


def stack(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = (), name: str = "variable", value: str = "value") -> DataFrame:
    """Wide to long: one row per (row, column) with the value cast to double; nulls kept."""
    return df.select(
        *keys,
        F.inline(F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in cols])),
    )


def column_summary(long: DataFrame, group: str = "variable", value: str = "value", columns: Sequence[str] | None = None) -> DataFrame:
    """n, n_missing, min, q1, median, mean, q3, max and sample sd per variable of a long table.

    Quartiles interpolate linearly between order statistics and come from the
    sort-based ``exact_quantiles``; the other statistics from one aggregation.
    With ``columns``, the table is a stored wide one and these columns are its variables,
    which are summarised without a row for each value.
    """
    if columns is not None:
        return _wide_summary(long, columns, group)
    v = F.col(value)
    basic = long.groupBy(group).agg(
        F.count(v).alias("n"),
        F.count_if(v.isNull()).alias("n_missing"),
        F.min(v).alias("min"),
        F.avg(v).alias("mean"),
        F.max(v).alias("max"),
        F.stddev_samp(v).alias("sd"),
    )
    q = exact_quantiles(long, group, value, [0.25, 0.5, 0.75])
    qw = q.groupBy(group).agg(
        F.max(F.when(F.col("prob") == 0.25, F.col("quantile"))).alias("q1"),
        F.max(F.when(F.col("prob") == 0.5, F.col("quantile"))).alias("median"),
        F.max(F.when(F.col("prob") == 0.75, F.col("quantile"))).alias("q3"),
    )
    return basic.join(qw, group, "left").select(
        group, "n", "n_missing", "min", "q1", "median", "mean", "q3", "max",
        F.when(F.col("n") >= 2, F.col("sd")).alias("sd"),
    )


def _wide_summary(df: DataFrame, cols: Sequence[str], group: str) -> DataFrame:
    stats = column_stats(df, cols)
    quartiles = column_quantiles(df, cols, [0.25, 0.5, 0.75], {c: s["n"] for c, s in stats.items()})
    rows = []
    for c, s in stats.items():
        q1, median, q3 = quartiles[c]
        sd = math.sqrt(s["squares"] / (s["n"] - 1)) if s["n"] >= 2 else None
        rows.append((c, s["n"], s["missing"], s["low"], q1, median, s["mean"], q3, s["high"], sd))
    return df.sparkSession.createDataFrame(rows, f"{group} string, n long, n_missing long, min double, q1 double, median double, mean double, q3 double, max double, sd double")


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequency of each non-null value."""
    return df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))


def fixed_histogram(
    long: DataFrame, bins: int = 30, group: str = "variable", value: str = "value", columns: dict[str, tuple[float, float]] | None = None
) -> DataFrame:
    """Equal-width histogram per variable from its min to its max; all bins listed.

    Bin b is [lo, hi) except the last, which includes the max; with min = max
    every value falls in bin 1. The per-variable (min, max) table has one row
    per variable and is broadcast, then values are counted by bin. With ``columns``,
    the table is a wide one and its variables are these columns, given with their min and max.
    """
    width = (F.col("_max") - F.col("_min")) / bins
    if columns is not None:
        rng = long.sparkSession.createDataFrame([(c, *ends) for c, ends in columns.items()], f"{group} string, _min double, _max double")
        counts = bin_counts(long, columns, bins).withColumnRenamed("variable", group)
    else:
        v = F.col(value)
        vals = long.filter(v.isNotNull())
        rng = vals.groupBy(group).agg(F.min(v).alias("_min"), F.max(v).alias("_max"))
        idx = F.when(F.col("_max") == F.col("_min"), F.lit(1)).otherwise(
            F.least(F.lit(bins), F.floor((v - F.col("_min")) / width).cast("int") + 1)
        )
        counts = vals.join(F.broadcast(rng), group).groupBy(group, idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = rng.select(group, "_min", "_max", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, [group, "bin"], "left")
    lo = F.col("_min") + (F.col("bin") - 1) * width
    hi = F.when(F.col("bin") == bins, F.col("_max")).otherwise(F.col("_min") + F.col("bin") * width)
    return out.select(group, "bin", lo.alias("lo"), hi.alias("hi"), F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def fd_histogram(long: DataFrame, group: str = "variable", value: str = "value") -> DataFrame:
    """Density histogram with Freedman-Diaconis width 2*IQR/n^(1/3) per variable.

    Bins are centred on multiples of the width and closed on the right:
    bin k covers ((k-0.5)w, (k+0.5)w]. A zero width falls back to
    (max-min)/30, then to 1. Only non-empty bins are returned.
    """
    v = F.col(value)
    vals = long.filter(v.isNotNull())
    stats = vals.groupBy(group).agg(F.count(v).alias("_n"), F.min(v).alias("_min"), F.max(v).alias("_max"))
    q = exact_quantiles(vals, group, value, [0.25, 0.75])
    iqr = q.groupBy(group).agg(
        (F.max(F.when(F.col("prob") == 0.75, F.col("quantile"))) - F.max(F.when(F.col("prob") == 0.25, F.col("quantile")))).alias("_iqr")
    )
    w0 = 2 * F.col("_iqr") / F.pow(F.col("_n"), 1.0 / 3)
    w1 = (F.col("_max") - F.col("_min")) / 30
    width = stats.join(iqr, group).select(
        group, "_n", F.when(w0 > 0, w0).when(w1 > 0, w1).otherwise(F.lit(1.0)).alias("_w")
    )
    k = F.ceil(v / F.col("_w") - 0.5)
    counted = vals.join(F.broadcast(width), group).groupBy(group, "_n", "_w", k.alias("_k")).agg(F.count(F.lit(1)).alias("count"))
    return counted.select(
        group,
        (F.col("_k") * F.col("_w")).alias("center"),
        "count",
        (F.col("count") / (F.col("_n") * F.col("_w"))).alias("density"),
    )


def _kernel_sums(curves: dict[str, tuple[float, float, float]], points: int):
    """Per task, the summed kernels of its values at every grid point, as one row per variable and point."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, rows in batch.groupby("variable"):
                lo, step, h = curves[name]
                into = sums.setdefault(name, np.zeros(points))
                x, n = rows["value"].to_numpy(), rows["n"].to_numpy()
                for at in range(0, len(x), 2048):
                    z = (lo + step * np.arange(points)[:, None] - x[at : at + 2048]) / h
                    into += np.exp(-0.5 * z * z) @ n[at : at + 2048]
        for name, total in sums.items():
            yield pd.DataFrame({"variable": name, "point": np.arange(points, dtype=np.int32), "total": total})

    return add


def kernel_density(
    long: DataFrame, points: int = 512, adjust: float = 1.2, group: str = "variable", value: str = "value"
) -> DataFrame:
    """Gaussian kernel density per variable on an even grid of ``points``.

    Bandwidth h = adjust * 0.9 * min(sd, IQR/1.34) * n^(-1/5) (sd if that min
    is 0); grid from min - 3h to max + 3h. Equal values are counted first. Each
    task adds the kernels of its values up to one vector per variable, and only
    those vectors are shuffled. A variable without spread (one value, or all
    equal) has no bandwidth and no rows.
    """
    v = F.col(value)
    vals = long.filter(v.isNotNull())
    stats = vals.groupBy(group).agg(
        F.count(v).alias("_n"), F.min(v).alias("_min"), F.max(v).alias("_max"), F.stddev_samp(v).alias("_sd")
    )
    q = exact_quantiles(vals, group, value, [0.25, 0.75])
    iqr = q.groupBy(group).agg((F.max("quantile") - F.min("quantile")).alias("_iqr"))
    m = F.least(F.col("_sd"), F.col("_iqr") / 1.34)
    h = F.lit(adjust * 0.9) * F.when(m > 0, m).otherwise(F.col("_sd")) * F.pow(F.col("_n"), -0.2)
    # One row per variable.
    known = stats.join(iqr, group).filter("_max > _min").select(group, "_n", "_min", "_max", h.alias("_h")).collect()
    curves = {
        r[group]: (r["_min"] - 3 * r["_h"], (r["_max"] - r["_min"] + 6 * r["_h"]) / (points - 1), r["_h"]) for r in known
    }
    counts = vals.filter(F.col(group).isin(list(curves))).groupBy(F.col(group).alias("variable"), v.alias("value")).agg(F.count(F.lit(1)).alias("n"))
    sums = counts.mapInPandas(_kernel_sums(curves, points), "variable string, point int, total double").groupBy("variable", "point").agg(F.sum("total").alias("total"))
    grid = long.sparkSession.createDataFrame(
        [(r[group], *curves[r[group]], r["_n"]) for r in known], "variable string, lo double, step double, h double, n long"
    )
    return sums.join(F.broadcast(grid), "variable").select(
        F.col("variable").alias(group),
        "point",
        (F.col("lo") + F.col("point") * F.col("step")).alias("x"),
        (F.col("total") / (F.col("n") * F.col("h") * math.sqrt(2 * math.pi))).alias("density"),
    )


def hexbin_counts(df: DataFrame, x: str, ys: Sequence[str], bins: int = 60) -> DataFrame:
    """Row counts per hexagonal cell of (feature, x) for each feature in ``ys``.

    Cells come from two offset rectangular lattices scaled to each pair's range;
    a point belongs to the nearer lattice centre. Returns cell indices, the
    cell centre in data units and the count.
    """
    pairs = [F.struct(F.lit(y).alias("feature"), F.col(y).cast("double").alias("fx"), F.col(x).cast("double").alias("fy")) for y in ys]
    long = df.select(F.inline(F.array(*pairs))).filter(F.col("fx").isNotNull() & F.col("fy").isNotNull())
    rng = long.groupBy("feature").agg(
        F.min("fx").alias("_x0"), F.max("fx").alias("_x1"), F.min("fy").alias("_y0"), F.max("fy").alias("_y1")
    )
    sx = F.greatest((F.col("_x1") - F.col("_x0")) / bins, F.lit(1e-12))
    sy = F.greatest((F.col("_y1") - F.col("_y0")) / (bins * math.sqrt(3)), F.lit(1e-12))
    j = long.join(F.broadcast(rng), "feature").select("feature", "_x0", "_y0", ((F.col("fx") - F.col("_x0")) / sx).alias("u"), ((F.col("fy") - F.col("_y0")) / sy).alias("v"), sx.alias("_sx"), sy.alias("_sy"))
    i1, j1 = F.round("u"), F.round("v")
    i2, j2 = F.floor("u") + 0.5, F.floor("v") + 0.5
    d1 = (F.col("u") - i1) ** 2 + 3 * (F.col("v") - j1) ** 2
    d2 = (F.col("u") - i2) ** 2 + 3 * (F.col("v") - j2) ** 2
    cu = F.when(d1 <= d2, i1).otherwise(i2)
    cv = F.when(d1 <= d2, j1).otherwise(j2)
    cells = j.select("feature", "_x0", "_y0", "_sx", "_sy", cu.alias("cu"), cv.alias("cv"))
    out = cells.groupBy("feature", "cu", "cv", "_x0", "_y0", "_sx", "_sy").agg(F.count(F.lit(1)).alias("count"))
    return out.select(
        "feature",
        F.lit(x).alias("target"),
        (F.col("cu") * 2).cast("long").alias("cell_i"),
        (F.col("cv") * 2).cast("long").alias("cell_j"),
        (F.col("_x0") + F.col("cu") * F.col("_sx")).alias("center_x"),
        (F.col("_y0") + F.col("cv") * F.col("_sy")).alias("center_y"),
        "count",
    )
