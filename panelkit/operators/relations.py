"""How many features relate to a few targets: sums and hexagonal cell counts of all pairs at once.

Tasks work on whole batches. Products of matrices with gaps set to 0 give the sums of
every pair over its complete rows, and each task counts cells before anything is
shuffled, so no row is ever repeated for a pair.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Cells along a feature's range.
CELLS = 60
#: Places in a cell are compared as whole numbers of this unit, so that ties are exact.
UNIT = 10**9
#: More than the half cells along any range.
SIDE = 4 * CELLS

_SUMS = ["n", "x", "y", "xx", "yy", "xy"]
_ENDS = ["low_x", "high_x", "low_y", "high_y"]


def _columns(batch: pa.RecordBatch, first: int, many: int) -> np.ndarray:
    return np.column_stack([batch.column(first + k).to_numpy(zero_copy_only=False).astype(float) for k in range(many)])


def pair_sums(df: DataFrame, features: Sequence[str], targets: Sequence[str], means: dict[str, float | None] | None = None) -> DataFrame:
    """A row for each pair of a feature and a target that has complete rows.

    n, correlation r, means, slope and intercept of the least-squares line, and the ends of
    both ranges, all over rows that have both values. Without spread, r and the line are null.
    ``means`` are those of all columns, if known.
    """
    columns = [*features, *targets]
    centre = [v or 0.0 for v in (df.agg(*[F.avg(c) for c in columns]).first() if means is None else [means.get(c) for c in columns])]
    p = len(features)
    names = pa.array([f for f in features for _ in targets]), pa.array([t for _ in features for t in targets])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(_SUMS), p, len(targets)))
        low, high = np.full((2, p, len(targets)), np.inf), np.full((2, p, len(targets)), -np.inf)
        for batch in batches:
            if not len(batch):
                continue
            x, y = _columns(batch, 0, p) - centre[:p], _columns(batch, p, len(targets)) - centre[p:]
            has_x, has_y = ~np.isnan(x), ~np.isnan(y)
            a, b, m, k = np.where(has_x, x, 0), np.where(has_y, y, 0), has_x.astype(float), has_y.astype(float)
            sums += [m.T @ k, a.T @ k, m.T @ b, (a * a).T @ k, m.T @ (b * b), a.T @ b]
            for t in range(len(targets)):
                both = has_x & has_y[:, [t]]
                for side, v in enumerate((x, y[:, [t]])):
                    low[side, :, t] = np.minimum(low[side, :, t], np.where(both, v, np.inf).min(axis=0))
                    high[side, :, t] = np.maximum(high[side, :, t], np.where(both, v, -np.inf).max(axis=0))
        yield pa.RecordBatch.from_arrays([*names, *[pa.array(v.ravel()) for v in [*sums, low[0], high[0], low[1], high[1]]]], ["feature", "target", *_SUMS, *_ENDS])

    schema = "feature string, target string, " + ", ".join(f"{c} double" for c in [*_SUMS, *_ENDS])
    totals = df.select(*[F.col(c).cast("double") for c in [*features, *targets]]).mapInArrow(add, schema).groupBy("feature", "target").agg(
        *[F.sum(c).alias(c) for c in _SUMS], *[(F.min if c.startswith("low") else F.max)(c).alias(c) for c in _ENDS]).where("n > 0")
    known = df.sparkSession.createDataFrame([(f, t, centre[i], centre[p + k]) for i, f in enumerate(features) for k, t in enumerate(targets)], "feature string, target string, cx double, cy double")
    mean_x, mean_y = F.col("x") / F.col("n"), F.col("y") / F.col("n")
    spread_x, spread_y, both = F.col("xx") - F.col("x") * mean_x, F.col("yy") - F.col("y") * mean_y, F.col("xy") - F.col("x") * mean_y
    flat_x, flat_y = F.col("high_x") > F.col("low_x"), F.col("high_y") > F.col("low_y")
    slope = F.when(flat_x, both / spread_x)
    return totals.join(F.broadcast(known), ["feature", "target"]).select(
        "feature", "target", F.col("n").cast("long").alias("n"), F.when(flat_x & flat_y, both / F.sqrt(spread_x * spread_y)).alias("r"), (mean_x + F.col("cx")).alias("mean_x"), (mean_y + F.col("cy")).alias("mean_y"),
        slope.alias("slope"), (mean_y + F.col("cy") - slope * (mean_x + F.col("cx"))).alias("intercept"))


def pair_ranges(df: DataFrame, features: Sequence[str], targets: Sequence[str]) -> dict[tuple[str, str], tuple[float, float, float, float]]:
    """Smallest and largest value of the feature and of the target, over each pair's complete rows."""
    out = {}
    for t in targets:
        ends = df.where(F.col(t).isNotNull()).agg(*[e for f in features for e in (F.min(f), F.max(f), F.min(F.when(F.col(f).isNotNull(), F.col(t))), F.max(F.when(F.col(f).isNotNull(), F.col(t))))]).first()
        out |= {(f, t): tuple(float(v) for v in ends[4 * k : 4 * k + 4]) for k, f in enumerate(features) if ends[4 * k] is not None}
    return out


def nearest_centres(u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Twice the coordinates of the nearest cell centre; centres are at whole numbers and at halves."""
    u, v = np.rint(u * UNIT).astype(np.int64), np.rint(v * UNIT).astype(np.int64)
    half = UNIT // 2
    whole = [-((half - x) // UNIT) for x in (u, v)]  # of two equally near, the lower one
    between = [-(-x // UNIT) for x in (u, v)]  # half a cell above the next lower whole number
    far = lambda a, b: (u - a) ** 2 + 3 * (v - b) ** 2
    first, second = far(whole[0] * UNIT, whole[1] * UNIT), far(between[0] * UNIT - half, between[1] * UNIT - half)
    lower = 2 * between[0] - 1 < 2 * whole[0]
    take = (second < first) | ((second == first) & lower)
    return np.where(take, 2 * between[0] - 1, 2 * whole[0]), np.where(take, 2 * between[1] - 1, 2 * whole[1])


def hexagon_counts(df: DataFrame, features: Sequence[str], targets: Sequence[str]) -> DataFrame:
    """(feature, target, centre_u, centre_v, n): rows in each hexagonal cell of every pair.

    Both ranges are scaled so that cells are regular; a range without width lies at 0.
    Rows that lack a value of the pair don't count.
    """
    ranges, p = pair_ranges(df, features, targets), len(features)

    def scaled(x: np.ndarray, low: float, high: float, cells: float) -> np.ndarray:
        return np.round(cells * (x - low) / (high - low), 9) if high > low else np.zeros(len(x))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells: dict[tuple, int] = {}
        for batch in batches:
            x, y = (_columns(batch, 0, p), _columns(batch, p, len(targets))) if len(batch) else (np.zeros((0, p)), np.zeros((0, len(targets))))
            for (feature, target), (low, high, low_y, high_y) in ranges.items():
                a, b = x[:, features.index(feature)], y[:, targets.index(target)]
                both = ~np.isnan(a) & ~np.isnan(b)
                u, v = nearest_centres(scaled(a[both], low, high, CELLS), scaled(b[both], low_y, high_y, CELLS / np.sqrt(3)))
                # both coordinates in one number, which is much faster to count than pairs
                for cell, n in zip(*np.unique((u + 1) * SIDE + v + 1, return_counts=True), strict=True):
                    at = feature, target, (cell // SIDE - 1) / 2, (cell % SIDE - 1) / 2
                    cells[at] = cells.get(at, 0) + int(n)
        rows = [(*k, n) for k, n in cells.items()]
        for at in range(0, len(rows), 50_000):
            part = list(zip(*rows[at : at + 50_000], strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in part], ["feature", "target", "centre_u", "centre_v", "n"])

    features, targets = list(features), list(targets)
    counts = df.select(*[F.col(c).cast("double") for c in [*features, *targets]]).mapInArrow(count, "feature string, target string, centre_u double, centre_v double, n long")
    return counts.groupBy("feature", "target", "centre_u", "centre_v").agg(F.sum("n").alias("n"))
