"""Planar polygon geometry on vertex arrays, evaluated row by row without a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ring_moments(ring: Column) -> Column:
    """Struct(area, sx, sy): |shoelace area| and area-weighted centroid sums of one ring.

    The ring is closed implicitly when its last point differs from its first.
    Vertices are shifted by the first vertex before the cross products, which
    keeps precision for projected coordinates in the millions of metres.
    """
    first = F.element_at(ring, 1)
    last = F.element_at(ring, -1)
    closed = F.when(
        (F.size(ring) > 0) & ((last["x"] != first["x"]) | (last["y"] != first["y"])), F.concat(ring, F.array(first))
    ).otherwise(ring)
    x0, y0 = first["x"], first["y"]
    # Pair each vertex with the next one; zip_with walks both arrays once.
    following = F.slice(closed, 2, F.greatest(F.size(closed) - 1, F.lit(0)))
    edges = F.zip_with(closed, following, lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    init = F.struct(F.lit(0.0).alias("c"), F.lit(0.0).alias("cx"), F.lit(0.0).alias("cy"))

    def step(acc, e):
        ax, ay = e["a"]["x"] - x0, e["a"]["y"] - y0
        bx, by = e["b"]["x"] - x0, e["b"]["y"] - y0
        cross = F.coalesce(ax * by - bx * ay, F.lit(0.0))
        return F.struct(
            (acc["c"] + cross).alias("c"),
            (acc["cx"] + F.coalesce((ax + bx) * cross, F.lit(0.0))).alias("cx"),
            (acc["cy"] + F.coalesce((ay + by) * cross, F.lit(0.0))).alias("cy"),
        )

    def finish(acc):
        signed = acc["c"] / 2
        ok = signed != 0
        area = F.abs(signed)
        return F.struct(
            F.when(ok, area).otherwise(F.lit(0.0)).alias("area"),
            F.when(ok, area * (x0 + acc["cx"] / (6 * signed))).otherwise(F.lit(0.0)).alias("sx"),
            F.when(ok, area * (y0 + acc["cy"] / (6 * signed))).otherwise(F.lit(0.0)).alias("sy"),
        )

    # The finishing step turns the sums into (|area|, |area| * centroid) once per ring.
    return F.aggregate(edges, init, step, finish)


def polygon_centroids(df: DataFrame, key: str, rings: str = "rings") -> DataFrame:
    """Area centroid (x, y), total area and ring count per row of outline rings.

    Rings with zero area contribute nothing; all-zero outlines get null x and y.
    """
    moments = F.transform(F.col(rings), _ring_moments)
    tot = F.aggregate(
        moments,
        F.struct(F.lit(0.0).alias("area"), F.lit(0.0).alias("sx"), F.lit(0.0).alias("sy")),
        lambda acc, m: F.struct(
            (acc["area"] + m["area"]).alias("area"), (acc["sx"] + m["sx"]).alias("sx"), (acc["sy"] + m["sy"]).alias("sy")
        ),
    )
    out = df.select(key, tot.alias("_t"), F.size(rings).cast("int").alias("n_rings"))
    has = F.col("_t.area") > 0
    return out.select(
        key,
        F.when(has, F.col("_t.sx") / F.col("_t.area")).alias("x"),
        F.when(has, F.col("_t.sy") / F.col("_t.area")).alias("y"),
        F.col("_t.area").alias("area_m2"),
        "n_rings",
    )
