"""Approximate nearest neighbours by inner product: a neighbour graph and greedy search on it.

The graph starts from exact neighbours within small blocks of vectors that lie on the
same sides of random planes. NN-descent then improves it: neighbours of a vector are
compared with each other, and whoever finds a nearer one takes it over. Each round is
a few Spark joins; comparing is matrix products inside tasks. A query walks the graph
from its entry points: it always goes on from the nearest vectors it has found.

Equal vectors are one node, however many there are. Links into a node beyond a bound are
drawn by chance, so a vector that is near to very many others stays small too.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.session import RunFolder

#: Neighbours that a node keeps; links into it that are followed back, about.
LINKS, BACK = 24, 16
#: Vectors compared with each other at the start, and how often they are dealt anew.
BLOCK, DEALS = 512, 3
#: The graph is done when a round renews less than this share of its links.
RENEWED = 0.02
#: The nearest vectors that a search goes on from.
BEAM = 320
#: Nodes of one task group.
GROUP = 2000

_EDGE = "a long, b long, s float, fresh boolean"
_EDGES = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("s", pa.float32()), ("fresh", pa.bool_())])


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors that are stored as bytes."""
    blobs = column.to_pylist()
    return np.frombuffer(b"".join(blobs), dtype="<f4").reshape(len(blobs), -1) if blobs else np.zeros((0, 1), np.float32)


def _edges(a: list | np.ndarray, b: list | np.ndarray, s: list | np.ndarray, fresh: np.ndarray | bool = True) -> pa.Table:
    flag = np.full(len(a), fresh) if isinstance(fresh, bool) else fresh
    return pa.Table.from_arrays([pa.array(x, f.type) for x, f in zip((a, b, s, flag), _EDGES, strict=True)], schema=_EDGES)


def _distinct(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Places of the first of each pair."""
    order = np.lexsort((b, a))
    new = np.ones(len(a), dtype=bool)
    new[1:] = (a[order][1:] != a[order][:-1]) | (b[order][1:] != b[order][:-1])
    return order[new]


def _segments(keys: np.ndarray) -> list[tuple[int, int]]:
    """Runs of equal values in sorted keys."""
    at = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]]) if len(keys) else np.zeros(1, np.int64)
    return list(zip(at[:-1].tolist(), at[1:].tolist(), strict=True))


def _nearest(edges: DataFrame, groups: int, keep: int) -> DataFrame:
    """Of each node's links the ``keep`` nearest, each once. A link that isn't fresh any more stays so."""

    def best(rows: pa.Table) -> pa.Table:
        a, b, s, fresh = (rows.column(c).to_numpy() for c in ("a", "b", "s", "fresh"))
        order = np.argsort(fresh, kind="stable")
        order = order[_distinct(a[order], b[order])]
        order = order[np.lexsort((b[order], -s[order], a[order]))]
        starts = np.repeat(*np.array([(i, j - i) for i, j in _segments(a[order])]).reshape(-1, 2).T)
        order = order[np.arange(len(order)) - starts < keep]
        return _edges(a[order], b[order], s[order], fresh[order])

    return edges.withColumn("g", F.pmod(F.xxhash64("a"), F.lit(groups))).groupBy("g").applyInArrow(best, _EDGE)


def encode(vectors: DataFrame, planes: int, largest: float) -> DataFrame:
    """(node, v, codes): the vector in single precision, and the sides of random planes that it lies on.

    Components are divided by the ``largest`` of all, so that no product overflows.
    """

    def pack(batches):
        for batch in batches:
            rows = batch.column(1).to_pylist()
            matrix = (np.array(rows, dtype=np.float64).reshape(len(rows), -1) / largest).astype(np.float32)
            draw = np.random.default_rng(7).standard_normal((matrix.shape[1], DEALS, planes), dtype=np.float32)
            sides = np.einsum("nd,dtp->ntp", matrix, draw) > 0
            codes = (sides * (1 << np.arange(planes))).sum(axis=2) if planes else np.zeros((len(rows), DEALS), np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([r.tobytes() for r in matrix.astype("<f4")], pa.binary()), pa.array(codes.tolist(), pa.list_(pa.int64()))], ["node", "v", "codes"])

    return vectors.select("node", "vector").mapInArrow(pack, "node long, v binary, codes array<long>")


def _start(nodes: DataFrame) -> DataFrame:
    """Exact neighbours within blocks; a code with more vectors than a block is dealt out by chance."""
    dealt = nodes.select("node", "v", F.posexplode("codes").alias("deal", "code"))
    many = dealt.groupBy("deal", "code").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    blocks = dealt.join(many, ["deal", "code"]).withColumn("part", F.pmod(F.xxhash64("node", "deal"), F.col("parts")))

    def compare(rows: pa.Table) -> pa.Table:
        ids, x = rows.column("node").to_numpy(), _matrix(rows.column("v"))
        near = x @ x.T
        np.fill_diagonal(near, -np.inf)
        keep = min(LINKS, len(ids) - 1)
        if not keep:
            return _edges([], [], [])
        b = np.argpartition(-near, keep - 1, axis=1)[:, :keep]
        return _edges(np.repeat(ids, keep), ids[b].ravel(), np.take_along_axis(near, b, 1).ravel())

    return blocks.groupBy("deal", "code", "part").applyInArrow(compare, _EDGE)


def _around(edges: DataFrame, salt: int) -> DataFrame:
    """(pivot, member, fresh): the links of each node, and some of those into it."""
    into = edges.groupBy("b").agg(F.count("*").alias("many"))
    chance = F.pmod(F.xxhash64("a", "b", F.lit(salt)), F.lit(1 << 20)) * F.col("many") < BACK * (1 << 20)
    back = edges.join(into, "b").where(chance).select(F.col("b").alias("pivot"), F.col("a").alias("member"), "fresh")
    return edges.select(F.col("a").alias("pivot"), F.col("b").alias("member"), "fresh").unionByName(back).groupBy("pivot", "member").agg(F.max("fresh").alias("fresh"))


def neighbour_graph(nodes: DataFrame, folder: RunFolder, groups: int) -> DataFrame:
    """Links (a, b, s, fresh) to the nearest nodes of each node that NN-descent finds."""
    spark = nodes.sparkSession

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("pivot")
        ids, least, fresh, x = rows.column("member").to_numpy(), rows.column("least").to_numpy(), rows.column("fresh").to_numpy(), _matrix(rows.column("v"))
        found = []
        for i, j in _segments(rows.column("pivot").to_numpy()):
            part = x[i:j]
            near = part @ part.T
            wanted = (near > least[i:j, None]) & (fresh[i:j, None] | fresh[i:j])
            np.fill_diagonal(wanted, False)
            a, b = np.nonzero(wanted)
            found.append((ids[i:j][a], ids[i:j][b], near[a, b]))
        a, b, s = (np.concatenate(c) for c in zip(*found, strict=True))
        once = _distinct(a, b)
        return _edges(a[once], b[once], s[once])

    _nearest(_start(nodes), groups, LINKS).write.parquet(folder.table("graph-0"))
    edges = spark.read.parquet(folder.table("graph-0"))
    for step in count(1):
        least = edges.groupBy("a").agg(F.when(F.count("*") >= LINKS, F.min("s")).otherwise(F.lit(float("-inf"))).cast("float").alias("least"))
        known = nodes.select(F.col("node").alias("member"), "v").join(least.withColumnRenamed("a", "member"), "member")
        pivots = _around(edges, step).join(known, "member").withColumn("g", F.pmod(F.xxhash64("pivot"), F.lit(groups)))
        better = pivots.groupBy("g").applyInArrow(compare, _EDGE)
        _nearest(edges.withColumn("fresh", F.lit(False)).unionByName(better), groups, LINKS).write.parquet(folder.table(f"graph-{step}"))
        edges = spark.read.parquet(folder.table(f"graph-{step}"))
        share = edges.agg(F.avg(F.col("fresh").cast("int"))).first()[0]
        if share is None or share < RENEWED:
            break
    return edges


def search(queries: DataFrame, nodes: DataFrame, edges: DataFrame, folder: RunFolder, groups: int) -> DataFrame:
    """(a, b, s): for each query ``a`` (node, v) the nearest nodes found, from the links ``edges`` has for it."""
    spark = nodes.sparkSession
    group = F.pmod(F.xxhash64("pivot"), F.lit(groups)).alias("g")
    _around(edges, 0).join(nodes.select(F.col("node").alias("member"), "v"), "member").select(group, "pivot", "member", "v").write.parquet(folder.table("around"))
    around = spark.read.parquet(folder.table("around"))

    def look(links: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(asked) or not len(links):
            return _edges([], [], [])
        links, asked = links.sort_by("pivot"), asked.sort_by("pivot")
        pivots, ids, x = links.column("pivot").to_numpy(), links.column("member").to_numpy(), _matrix(links.column("v"))
        wanted, query, least, q = asked.column("pivot").to_numpy(), asked.column("a").to_numpy(), asked.column("least").to_numpy(), _matrix(asked.column("v"))
        place = {int(pivots[i]): (i, j) for i, j in _segments(pivots)}
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32))]
        for i, j in _segments(wanted):
            k, m = place.get(int(wanted[i]), (0, 0))
            near = q[i:j] @ x[k:m].T
            a, b = np.nonzero((near > least[i:j, None]) & (query[i:j, None] != ids[k:m]))
            found.append((query[i:j][a], ids[k:m][b], near[a, b]))
        a, b, s = (np.concatenate(c) for c in zip(*found, strict=True))
        once = _distinct(a, b)
        return _edges(a[once], b[once], s[once])

    beam = edges.join(queries.select(F.col("node").alias("a")), "a", "left_semi").withColumn("fresh", F.lit(True))
    for step in count():
        least = beam.groupBy("a").agg(F.when(F.count("*") >= BEAM, F.min("s")).otherwise(F.lit(float("-inf"))).cast("float").alias("least"))
        asked = (beam.where("fresh").select("a", F.col("b").alias("pivot")).join(least, "a").join(queries.select(F.col("node").alias("a"), "v"), "a")
                 .select(group, "pivot", "a", "least", "v"))
        more = around.groupBy("g").cogroup(asked.groupBy("g")).applyInArrow(look, _EDGE)
        _nearest(beam.withColumn("fresh", F.lit(False)).unionByName(more), groups, BEAM).write.parquet(folder.table(f"beam-{step}"))
        beam = spark.read.parquet(folder.table(f"beam-{step}"))
        if beam.where("fresh").isEmpty():
            break
    return beam


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the ``k`` nearest other rows that are found.

    ``vectors`` has vec_id and a vector; ``queries`` has the vec_id of rows of it. Nearness
    is the inner product, in double precision; equal scores go by the smaller vec_id.
    Vectors that are null, zero, haven't the commonest length or hold a null or a number that isn't
    finite take no part, nor do rows without a vec_id. Repeated rows of a vec_id count
    once. With fewer than ``k`` others, all come back.
    """
    spark, folder = vectors.sparkSession, RunFolder(vectors.sparkSession, "neighbours")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col(vector).alias("vector"))
            .where(F.col("vec_id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0)))
    usual = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("many"), F.max(F.array_max(F.transform("vector", lambda x: F.abs(x.cast("double"))))).alias("largest")).orderBy(F.desc("many"), F.desc("size")).first()
    size, largest = (usual.size, usual.largest) if usual else (0, 1.0)
    # the smallest ids of equal vectors, first within each input partition, as any number may be equal
    ids = lambda c: F.slice(F.array_sort(F.array_distinct(c)), 1, k + 1)
    some = rows.where(F.size("vector") == size).groupBy("vector", F.spark_partition_id().alias("p")).agg(ids(F.collect_list("vec_id")).alias("ids"))
    some.groupBy("vector").agg(ids(F.flatten(F.collect_list("ids"))).alias("ids")).withColumn("node", F.col("ids")[0]).write.parquet(folder.table("vectors"))
    distinct = spark.read.parquet(folder.table("vectors"))
    many = distinct.count()
    groups = max(int(spark.conf.get("spark.sql.shuffle.partitions")), many // GROUP)
    encode(distinct, max(0, int(np.ceil(np.log2(max(many, 1) / BLOCK)))), largest).write.parquet(folder.table("nodes"))
    nodes = spark.read.parquet(folder.table("nodes")).select("node", "v", "codes")

    asked = rows.join(queries.select(F.col("vec_id").cast("long").alias("vec_id")).distinct(), "vec_id", "left_semi").join(distinct.select("vector", "node"), "vector").select(F.col("vec_id").alias("query_id"), "node").distinct()
    edges = neighbour_graph(nodes, folder, groups)
    starts = nodes.join(asked.select("node").distinct(), "node", "left_semi")
    found = search(starts, nodes, edges, folder, groups).select("a", "b").unionByName(starts.select(F.col("node").alias("a"), F.col("node").alias("b")))
    of = lambda name, x: distinct.select(F.col("node").alias(name), F.col("vector").alias(x), *([F.col("ids")] if name == "b" else []))
    dot = F.aggregate(F.zip_with("x", "y", lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0), lambda s, x: s + x)
    scored = found.join(of("a", "x"), "a").join(of("b", "y"), "b").select("a", dot.alias("score"), "ids")
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id"))), 1, k + 1)
    lists = scored.select("a", "score", F.explode("ids").alias("vec_id")).groupBy("a").agg(best.alias("best"))
    others = F.slice(F.filter("best", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return (asked.join(lists.withColumnRenamed("a", "node"), "node").select("query_id", F.posexplode(others).alias("place", "of"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "of.vec_id", (-F.col("of.far")).alias("score")))
