"""Fitted column transforms: Yeo-Johnson powers, z-scores and missing-value flags.

Fitting collects only small parameter tables (one row per column); applying
is a single projection of built-in expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.power import yeo_johnson
from panelkit.operators.powers import fit_powers


def fit_yeo_johnson(df: DataFrame, cols: Sequence[str], low: float = -5.0, high: float = 5.0) -> DataFrame:
    """Maximum-likelihood Yeo-Johnson power per column: (column_name, n, lambda, loglik).

    Columns with fewer than two distinct values get null lambda and loglik.
    """
    rows = [(c, n, power, likelihood) for c, (n, power, likelihood, _) in fit_powers(df, cols, low, high).items()]
    return df.sparkSession.createDataFrame(rows, "column_name string, n bigint, lambda double, loglik double")


def apply_yeo_johnson(
    df: DataFrame, keys: Sequence[str], lambdas: dict[str, float], prefix: str = "yj_", scale: bool = True
) -> DataFrame:
    """psi(x, lambda) per column, then (psi - mean) / sample sd over the column's values.

    Nulls stay null; a column with sd 0 or fewer than two values gives null.
    """
    psi = df.select(*keys, *[yeo_johnson(F.col(c).cast("double"), lam).alias(c) for c, lam in lambdas.items()])
    if not scale:
        return psi.select(*keys, *[F.col(c).alias(f"{prefix}{c}") for c in lambdas])
    stats = psi.agg(*[F.avg(c).alias(f"m_{i}") for i, c in enumerate(lambdas)], *[F.stddev_samp(c).alias(f"s_{i}") for i, c in enumerate(lambdas)]).first()
    cols = []
    for i, c in enumerate(lambdas):
        m, s = stats[f"m_{i}"], stats[f"s_{i}"]
        if s is None or s == 0 or m is None:
            cols.append(F.lit(None).cast("double").alias(f"{prefix}{c}"))
        else:
            cols.append(((F.col(c) - F.lit(m)) / F.lit(s)).alias(f"{prefix}{c}"))
    return psi.select(*keys, *cols)


def fit_standardizer(df: DataFrame, cols: Sequence[str], ddof: int = 1) -> DataFrame:
    """Scaling parameters (column_name, mean, sd) over each column's non-null values."""
    sd = F.stddev_samp if ddof == 1 else F.stddev_pop
    wide = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)], *[sd(c).alias(f"s{i}") for i, c in enumerate(cols)])
    return wide.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("sd")) for i, c in enumerate(cols)]))
    )


def apply_standardizer(df: DataFrame, keys: Sequence[str], params: DataFrame, prefix: str = "z_") -> DataFrame:
    """z = (x - mean) / sd with the fitted parameters; sd 0 gives z = 0 for non-null values."""
    p = {r["column_name"]: (r["mean"], r["sd"]) for r in params.collect()}
    cols = []
    for c, (m, s) in p.items():
        x = F.col(c)
        if m is None:
            z = F.lit(None).cast("double")
        elif s is None or s == 0 or np.isnan(s):
            z = F.when(x.isNotNull(), F.lit(0.0))
        else:
            z = (x - F.lit(m)) / F.lit(s)
        cols.append(z.alias(f"{prefix}{c}"))
    return df.select(*keys, *cols)


def missing_flags(df: DataFrame, cols: Sequence[str], suffix: str = "_was_na") -> DataFrame:
    """Pass every column through and add ``<col>_was_na`` (1 if null, else 0) for the listed ones."""
    return df.select("*", *[F.col(c).isNull().cast("int").alias(f"{c}{suffix}") for c in cols])
