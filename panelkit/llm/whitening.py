"""Whitening of embeddings: centre them, turn them onto principal components, scale these to variance 1.

Means and covariance come from all distinct vectors, in two passes over a table. The
covariance's leading eigenpairs come from FEAST: a contour in the complex plane around a
part of the spectrum, with solves of the shifted covariance at a few points of it,
projects a few random vectors onto the eigenvectors in there, and a Rayleigh-Ritz step
separates them. Each part of the spectrum is a task of its own. Counts of negative
pivots (the inertia of the shifted covariance) place the parts beforehand and tell
afterwards whether an eigenvalue is missing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.session import RunFolder

#: Eigenvalues in one part of the spectrum, about.
PART = 6
#: Points of the half contour.
POINTS = 8
#: Variance below this share of the largest is rounding.
LEAST_VARIANCE = 1e-12


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and the one beside it of a symmetric matrix after reflections, which keep its eigenvalues."""
    a = a.copy()
    for k in range(len(a) - 2):
        x = a[k + 1 :, k].copy()
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        if not x.any():
            continue
        x /= np.linalg.norm(x)
        a[k + 1 :] -= 2 * np.outer(x, x @ a[k + 1 :])
        a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ x, x)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(bands: tuple[np.ndarray, np.ndarray], shift: float) -> int:
    """Eigenvalues above ``shift``: the positive pivots when the shifted matrix is eliminated."""
    diagonal, beside = bands
    least = np.finfo(float).tiny / np.finfo(float).eps
    pivot, above = 1.0, 0
    for d, b in zip(diagonal.tolist(), [0.0, *(beside * beside).tolist()], strict=True):
        pivot = d - shift - b / pivot
        if abs(pivot) < least:
            pivot = -least
        above += pivot > 0
    return above


def spectrum_parts(bands: tuple[np.ndarray, np.ndarray], top: float, wanted: int) -> list[tuple[float, float, int]]:
    """(low, high, eigenvalues between them) for parts that hold the ``wanted`` largest eigenvalues.

    A part has about PART of them, or more where they are too close to be told apart.
    """
    floor, narrow = LEAST_VARIANCE * top, 1e-9 * top
    wanted = min(wanted, count_above(bands, floor))
    parts, high, taken = [], 1.01 * top, 0
    while taken < wanted:
        aim, low, too_low = min(taken + PART, wanted), high, floor
        # the highest border, nearly, with as many eigenvalues above it as aimed at
        while low == high or (count_above(bands, low) < aim):
            middle = (low + too_low) / 2
            if low - too_low <= narrow:
                low = too_low
            elif count_above(bands, middle) > aim:
                too_low = middle
            else:
                low = middle
        above = count_above(bands, low)
        parts.append((low, high, above - taken))
        high, taken = low, above
    return parts


def feast(a: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """Unit eigenvectors of the ``count`` eigenvalues of ``a`` between ``low`` and ``high``, as columns."""
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turn = np.exp(-0.5j * np.pi * (nodes - 1))
    middle, radius, size = (low + high) / 2, (high - low) / 2, len(a)
    columns = min(size, 2 * count + 4)
    y, last = np.random.default_rng(5).standard_normal((size, columns)), np.inf
    while True:
        q = np.zeros_like(y)
        for t, w in zip(turn, weights, strict=True):
            q += w / 2 * (radius * t * np.linalg.solve((middle + radius * t) * np.eye(size) - a, y)).real
        q = np.linalg.qr(q)[0] if columns < size else np.eye(size)
        values, turned = np.linalg.eigh(q.T @ a @ q)
        y = q @ turned
        inside = (values > low) & (values <= high)
        error = np.abs(a @ y[:, inside] - y[:, inside] * values[inside]).max(initial=0.0)
        if inside.sum() == count and (error <= 1e-15 * high * size or error >= last / 2):
            return y[:, inside]
        if columns == size:  # nothing was left out, so a border runs through rounding errors of a value
            return y[:, np.argsort(np.abs(values - middle))[:count]]
        if inside.sum() == count:
            last = error
        else:
            columns = min(size, 2 * columns)
            y = np.concatenate([y, np.random.default_rng(columns).standard_normal((size, columns - y.shape[1]))], axis=1)


def leading_components(spark: SparkSession, covariance: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and their unit eigenvectors as columns."""
    size, total = len(covariance), float(np.trace(covariance))
    if not total > 0:
        return np.zeros(0), np.zeros((size, 0))
    scaled = covariance / total
    bands = tridiagonal(scaled)
    parts = spectrum_parts(bands, float(np.linalg.norm(scaled)), wanted)
    matrix = spark.sparkContext.broadcast(scaled)  # its size depends on the embedding's length alone

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, count in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                yield pa.RecordBatch.from_arrays([pa.array(feast(matrix.value, low, high, count).T.tolist(), pa.list_(pa.float64()))], ["vector"])

    rows = spark.createDataFrame(parts, "low double, high double, count int").repartition(len(parts), "low")
    found = np.array([r.vector for r in rows.mapInArrow(solve, "vector array<double>").collect()])
    q = np.linalg.qr(found.T)[0]  # parts share no eigenvector; one more Rayleigh-Ritz step squares them exactly
    values, turned = np.linalg.eigh(q.T @ scaled @ q)
    order = np.argsort(-values)[:wanted]
    return values[order] * total, (q @ turned)[:, order]


class _Centre:
    """Exact differences of whole-number vectors from their mean."""

    def __init__(self, n: int, sums: list[int]):
        self.n, self.near = n, np.array([round(s / n) for s in sums], dtype=np.int64)
        self.rest = np.array([s - n * m for s, m in zip(sums, self.near.tolist(), strict=True)], dtype=np.int64)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return (x - self.near) - self.rest / self.n

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """Squared distance from the mean, times n squared. None if it is too large for a long."""
        far = self.n * (x - self.near) - self.rest
        rough = (far.astype(float) ** 2).sum(axis=1)
        return [v if r < 2**62 else None for v, r in zip((far * far).sum(axis=1).tolist(), rough.tolist(), strict=True)]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """Number of vectors, and their exact sum."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, 0
        for batch in batches:
            if len(batch):
                n, total = n + len(batch), total + _matrix(batch.column(0)).sum(axis=0).astype(object)
        if n:
            yield pa.RecordBatch.from_arrays([pa.array(range(-1, len(total)), pa.int32()), pa.array([Decimal(v) for v in [n, *total]], pa.decimal128(38, 0))], ["place", "total"])

    rows = vectors.mapInArrow(add, "place int, total decimal(38,0)").groupBy("place").agg(F.sum("total")).orderBy("place").collect()
    values = [int(r[1]) for r in rows]
    return (values[0], values[1:]) if values else (0, [])


def _cross_products(vectors: DataFrame, change: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of the products of all pairs of coordinates, after ``change``."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                x = change(_matrix(batch.column(0)))
                total = x.T @ x if total is None else total + x.T @ x
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total.tolist(), pa.list_(pa.float64()))], ["row", "products"])

    def add(key: tuple, rows: pa.Table) -> pa.Table:
        return pa.table({"row": [key[0]], "products": [_matrix(rows.column("products").combine_chunks()).sum(axis=0)]}, schema=schema)

    schema = pa.schema([("row", pa.int32()), ("products", pa.list_(pa.float64()))])
    rows = vectors.mapInArrow(multiply, "row int, products array<double>").groupBy("row").applyInArrow(add, "row int, products array<double>")
    return np.array([r.products for r in rows.orderBy("row").collect()])


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error), a row per vector and component.

    ``vectors`` has vec_id and ``vector``, an array of whole numbers (embeddings in fixed
    point), so that sums are exact in any order; other columns are ignored. Means and
    covariance are over distinct vectors, ``n`` in number: copies don't count twice.
    ``whitened`` is the vector's place on the component, with variance 1; ``explained``
    the component's share of all variance. ``deviation`` is the squared distance from the mean,
    times n squared, or null if that is too large. ``identity_error`` says by how much
    the covariance of all whitened vectors differs from the identity at most.

    Vectors that are null, hold a null or haven't the commonest length (of equally
    common ones the longest) take no part; rows with equal or no vec_id are treated as any
    other. Components without variance are left out, so fewer than two distinct vectors
    give an empty result.
    """
    spark, folder = vectors.sparkSession, RunFolder(vectors.sparkSession, "whitening")
    rows = vectors.select("vec_id", F.col("vector").cast("array<long>").alias("vector")).where(F.forall("vector", lambda x: x.isNotNull()) & (F.size("vector") > 0))
    size = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("many")).orderBy(F.desc("many"), F.desc("size")).first()
    rows = rows.where(F.size("vector") == (size.size if size else 0))
    rows.select("vector").distinct().write.parquet(folder.table("distinct"))
    distinct = spark.read.parquet(folder.table("distinct"))
    n, sums = _sums(distinct)
    result = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    centre = _Centre(n, sums) if n else None
    covariance = _cross_products(distinct, centre) / n if n else np.zeros((0, 0))
    values, axes = leading_components(spark, covariance, components)
    if not len(values):
        return spark.createDataFrame([], result)
    scaled, explained = axes / np.sqrt(values), values / np.trace(covariance)
    error = float(np.abs(_cross_products(distinct, lambda x: centre(x) @ scaled) / n - np.eye(len(values))).max())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(explained)
        for batch in batches:
            x = _matrix(batch.column(1)) if len(batch) else np.zeros((0, len(sums)), np.int64)
            each = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), pa.array(np.full(len(each), n)),
                pa.array(centre.deviation(x), pa.int64()).take(pa.array(each)), pa.array((centre(x) @ scaled).ravel()), pa.array(np.tile(explained, len(x))),
                pa.array(np.full(len(each), error))], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.select(F.col("vec_id").cast("long"), "vector").mapInArrow(place, result)
