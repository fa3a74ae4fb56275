"""Per-entity time-series operators: exponential smoothing, its fitted weight, and row lags.

A series is one entity's rows in order of a date column, taken by position
(date gaps are ignored). Each entity's series is gathered into one sorted
array with ``collect_list`` -- bounded by the number of calendar days, which
does not grow with the number of entities -- and the recurrence runs as a
JVM-side higher-order ``aggregate``; the rows are then re-expanded with
``inline``. The work is one shuffle on the entity key; no Python runs.
Fitting the weight needs many passes per series, so it runs as a grouped
Pandas function instead (still one shuffle on the entity key).

Smoothing is one-step-ahead simple exponential smoothing:
``s1 = null``, ``s2 = x1``, ``s_t = a*x_(t-1) + (1-a)*s_(t-1)``. A null value either
carries the level forward or makes the whole smoothed series null.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROWS, _SMOOTHED = "_series_rows", "_series_smoothed"


def _values(rows: Column, name: str) -> Column:
    return F.transform(rows, lambda r: r[name])


def _has_null(xs: Column) -> Column:
    return F.exists(xs, lambda x: x.isNull())


def smoothed_rows(rows: Column, cols: Sequence[str], alpha: float | Column) -> Column:
    """Array with the one-step-ahead smoothed values of all ``cols`` for an ordered array of rows.

    A null value leaves the smoothed level unchanged (the next forecast repeats the
    last one). All columns grow one array together, since each step copies it.
    """
    a = alpha if isinstance(alpha, Column) else F.lit(float(alpha))
    none = F.struct(*[F.lit(None).cast("double").alias(c) for c in cols])
    init = F.struct(none.alias("s"), F.filter(F.array(none), lambda _: F.lit(False)).alias("out"))

    def level(s, x):
        return F.when(x.isNull(), s).when(s.isNull(), x).otherwise(a * x + (F.lit(1.0) - a) * s)

    def step(acc, row):
        levels = F.struct(*[level(acc["s"][c], row[c].cast("double")).alias(c) for c in cols])
        return F.struct(levels.alias("s"), F.array_append(acc["out"], acc["s"]).alias("out"))

    return F.aggregate(rows, init, step, lambda acc: acc["out"])


def _series(df: DataFrame, entity: str, order: str, carry: Sequence[str]) -> DataFrame:
    rest = [c for c in carry if c not in (order, entity)]
    return df.groupBy(entity).agg(F.sort_array(F.collect_list(F.struct(order, *rest))).alias(_ROWS))


def smooth_and_lag(
    df: DataFrame,
    entity: str,
    order: str,
    cols: Sequence[str],
    alpha: float = 0.3,
    lags: Sequence[int] = (),
    prefix: str = "smoothed_",
    lag_suffix: str = "_l{k}",
    gaps: str = "null_series",
    position: str | None = None,
) -> DataFrame:
    """Add ``<prefix><col>`` per column and, per lag k, the smoothed value k rows back.

    Lag names follow ``lag_suffix`` with ``k`` = lag + 1, so lag 1 is ``_l2``
    and lag 2 is ``_l3``. All input columns are carried through; ``position``
    names an optional 1-based row position within the entity. With ``gaps="null_series"``
    any null makes the whole smoothed series null; with ``"carry"`` it keeps the level.
    """
    carry = [c for c in df.columns if c != entity]
    grouped = _series(df, entity, order, carry)
    whole = {c: f"_whole_{c}" for c in cols} if gaps == "null_series" else {}
    grouped = grouped.select(
        entity, _ROWS, smoothed_rows(F.col(_ROWS), cols, alpha).alias(_SMOOTHED),
        *[(~_has_null(_values(F.col(_ROWS), c))).alias(a) for c, a in whole.items()],
    )

    # Rows and their smoothed values stay whole here; taking them apart afterwards runs in generated code.
    places = {0: f"{_SMOOTHED}_0", **{lag: f"{_SMOOTHED}_{lag}" for lag in lags}}

    def build(r, i):
        back = [F.when(i >= lag, F.element_at(F.col(_SMOOTHED), i - F.lit(lag - 1))).alias(name) for lag, name in places.items()]
        return F.struct(r.alias("_row"), *back, (i + 1).alias("_place"))

    def smoothed(c: str, lag: int) -> Column:
        value = F.col(places[lag])[c]
        return F.when(F.col(whole[c]), value) if c in whole else value

    out = grouped.select(entity, *whole.values(), F.inline(F.transform(F.col(_ROWS), build)))
    new = [smoothed(c, lag).alias(f"{prefix}{c}{lag_suffix.format(k=lag + 1) if lag else ''}") for c in cols for lag in places]
    own = [F.col(c) if c == entity else F.col("_row")[c].alias(c) for c in df.columns]
    return out.select(*own, *new, *([F.col("_place").alias(position)] if position else []))


def _grid_sse(x: np.ndarray, alphas: np.ndarray) -> np.ndarray:
    """SSE of one-step-ahead smoothing for V series (rows of x, length T) and V x G
    candidate weights, looping over time with vectorised weights. NaN carries the level forward."""
    s = np.repeat(x[:, :1], alphas.shape[1], axis=1)
    total = np.zeros_like(alphas)
    for t in range(1, x.shape[1]):
        xt = x[:, t : t + 1]
        err = xt - s
        total += np.where(np.isnan(err), 0.0, err * err)
        s = np.where(np.isnan(xt), s, np.where(np.isnan(s), xt, alphas * xt + (1.0 - alphas) * s))
    return total


def _best_weights(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Grid search in [0, 1] (step 0.02), refined twice (steps 0.001 and 0.00005)."""
    v = x.shape[0]
    grid = np.tile(np.linspace(0.0, 1.0, 51), (v, 1))
    sse = _grid_sse(x, grid)
    pick = np.argmin(sse, axis=1)
    best_a, best_s = grid[np.arange(v), pick], sse[np.arange(v), pick]
    for half in (0.02, 0.001):
        cand = np.clip(best_a[:, None] + np.linspace(-half, half, 41)[None, :], 0.0, 1.0)
        cs = _grid_sse(x, cand)
        k = np.argmin(cs, axis=1)
        better = cs[np.arange(v), k] < best_s
        best_a = np.where(better, cand[np.arange(v), k], best_a)
        best_s = np.where(better, cs[np.arange(v), k], best_s)
    return best_a, best_s


def fit_smoothing_weights(
    df: DataFrame, entity: str, order: str, cols: Sequence[str], min_length: int = 3
) -> DataFrame:
    """One row per (entity, variable): the alpha in [0, 1] minimising the
    one-step-ahead squared error sum over t >= 2, that sse, and the series length n.

    Runs as a grouped ``applyInPandas`` per entity (a series is bounded by the
    calendar), evaluating the whole weight grid for all of the entity's series
    at once with NumPy. A null carries the smoothed level forward and has no error
    of its own; ``n`` counts the other values. Fewer than ``min_length`` of them
    give null alpha and sse.
    """
    cols = list(cols)
    key_type = df.schema[entity].dataType.simpleString()
    schema = f"{entity} {key_type}, variable string, alpha double, sse double, n bigint"

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        alpha, sse, n = fitted_weights(pdf.sort_values(order)[cols].to_numpy(dtype="float64").T, min_length)
        return pd.DataFrame({entity: pdf[entity].iloc[0], "variable": cols, "alpha": alpha, "sse": sse, "n": n})

    return df.select(entity, order, *cols).groupBy(entity).applyInPandas(fit, schema)


def fitted_weights(x: np.ndarray, min_length: int = 3) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best weight, its squared error and the number of values of each series (rows of ``x``, NaN for none)."""
    n = (~np.isnan(x)).sum(axis=1)
    ok = n >= min_length
    alpha, sse = np.full(len(x), np.nan), np.full(len(x), np.nan)
    if ok.any():
        alpha[ok], sse[ok] = _best_weights(x[ok])
    return alpha, sse, n


def smooth_fitted(df: DataFrame, entity: str, order: str, cols: Sequence[str], position: str) -> DataFrame:
    """(entity, order, ``position``, ``smoothed_<col>`` and its ``_l2`` and ``_l3``) with each series' own best weight.

    ``position`` counts an entity's rows from 1. Lags are one and two rows back. A series
    with too few values for a weight stays null.
    """
    names = [f"smoothed_{c}{lag}" for c in cols for lag in ("", "_l2", "_l3")]
    types = {f.name: f.dataType.simpleString() for f in df.schema}

    def smooth(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order)
        x = pdf[list(cols)].to_numpy(dtype="float64").T
        alpha, _, _ = fitted_weights(x)
        out = np.full((len(cols), 3, x.shape[1]), np.nan)
        level = np.full(len(cols), np.nan)
        for t in range(x.shape[1]):
            for lag in range(min(3, x.shape[1] - t)):
                out[:, lag, t + lag] = level
            now = np.where(np.isnan(alpha), np.nan, x[:, t])
            level = np.where(np.isnan(now), level, np.where(np.isnan(level), now, alpha * now + (1 - alpha) * level))
        found = pd.DataFrame(out.reshape(-1, x.shape[1]).T, columns=names)
        return pd.concat([pdf[[entity, order]].reset_index(drop=True), pd.Series(np.arange(1, len(pdf) + 1), name=position), found], axis=1)

    schema = f"{entity} {types[entity]}, {order} {types[order]}, {position} long, " + ", ".join(f"{n} double" for n in names)
    return df.select(entity, order, *cols).groupBy(entity).applyInPandas(smooth, schema)
