"""Near-duplicate documents by an exact similarity join on word shingles.

The global order of shingles is cut into ranges (vertical partitioning). Ranges
first tell which shingles other documents have too. A document whose partners
could not reach the threshold drops out there; of the rest, only the rarest
shingles look for partners. Overlaps of a candidate pair are counted range by
range and summed.

Copies count as one class. Of the documents that share a rare shingle, all are
compared with one drawn by chance, another for each shingle. Only those that stay
apart after that are compared with each other, so a large group of near copies
never makes all its pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm import census
from panelkit.llm.components import connected_components
from panelkit.llm.hashing import flatten, mix, shingle_sets
from panelkit.session import RunFolder

PARITIES = 8
_SETS = "doc_id long, n long, common long, class long, segment int, shingles array<long>, parity array<long>"


def parity(shingles: np.ndarray) -> np.ndarray:
    """Whether each of 512 cells holds an odd number of shingles, as bits of 8 numbers.

    Two sets differ in at least as many shingles as their parities differ in bits.
    """
    cells = np.bincount((shingles >> np.uint64(55)).astype(np.int64), minlength=64 * PARITIES) & 1
    return np.packbits(cells.astype(np.uint8)).view(np.int64)


def _sets(packed: DataFrame, words: int, percent: int) -> DataFrame:
    """A row per document (segment -1), with its rarest shingles if it can have a partner; then its segments."""
    ranges = census.range_count(packed, 0.2)
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("common", pa.int64()), ("class", pa.int64()), ("segment", pa.int32()), ("shingles", pa.list_(pa.int64())), ("parity", pa.list_(pa.int64()))])

    def shingles_of(rows: pa.Table) -> list[np.ndarray]:
        return shingle_sets(*flatten(rows.column("text")), words)

    def send(key: tuple, rows: pa.Table) -> pa.Table:
        names = np.unique(np.concatenate([np.zeros(0, np.uint64), *shingles_of(rows)]))
        return census.table(census.messages(key[0].as_py(), 0, names, ranges, 4), census.MESSAGE_SCHEMA)

    def keep(key: tuple, rows: pa.Table, replies: pa.Table) -> pa.Table:
        ids, sets = rows.column("doc_id").to_pylist(), shingles_of(rows)
        names, here = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets]), return_counts=True)
        packs = census.answers(replies, 0)
        shared = (packs > 1) | (here > 1)
        out = []
        for doc_id, own in zip(ids, sets, strict=True):
            at = np.searchsorted(names, own)
            common, n = own[shared[at]], len(own)
            need = -(-percent * n // 100)
            if not n or len(common) < need:
                out.append((doc_id, n, len(common), None, -1, None, None))
                continue
            kind = int(mix(own).sum(dtype=np.uint64).astype(np.int64))
            seldom = common[np.lexsort((common, packs[at][shared[at]]))]
            out.append((doc_id, n, len(common), kind, -1, seldom[: len(common) - need + 1].view(np.int64), parity(own)))
            part = (common >> np.uint64(62)).astype(int)
            out += [(doc_id, n, len(common), kind, k, common[part == k].view(np.int64), None) for k in np.unique(part).tolist()]
        return census.table(out, schema)

    replies = census.compare(packed.groupBy("pack").applyInArrow(send, census.MESSAGE), {0: 4})
    return packed.groupBy("pack").cogroup(replies.groupBy("pack")).applyInArrow(keep, _SETS)


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that reach the threshold: overlaps counted by segment, then summed."""
    left = sets.where("segment >= 0").select(F.col("doc_id").alias("a"), F.col("n").alias("na"), "segment", F.col("shingles").alias("sa"))
    right = sets.where("segment >= 0").select(F.col("doc_id").alias("b"), F.col("n").alias("nb"), "segment", F.col("shingles").alias("sb"))
    partial = pairs.join(left, "a").join(right, ["b", "segment"]).select("a", "b", "na", "nb", F.size(F.array_intersect("sa", "sb")).alias("part"))
    both = partial.groupBy("a", "b").agg(F.first("na").alias("na"), F.first("nb").alias("nb"), F.sum("part").alias("both"))
    return both.where(100 * F.col("both") >= percent * (F.col("na") + F.col("nb") - F.col("both"))).select("a", "b")


def near_duplicates(docs: DataFrame, text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Two documents link when their sets of ``words``-word shingles have a Jaccard
    similarity of at least ``percent``/100; component_id is the smallest doc_id that
    links reach. Words are runs without blanks and control spaces, A-Z in lower case.
    A text with fewer words is one shingle; an empty or null one has none and no
    link. Rows of equal doc_id are one node. Null ids share one component and stay null.
    """
    folder = RunFolder(docs.sparkSession, "near-duplicates")
    spark = docs.sparkSession
    packed = census.pack_documents(docs, folder, text)
    _sets(packed, words, percent).write.parquet(folder.table("sets"))
    folder.release("packs")
    every = spark.read.parquet(folder.table("sets"))
    heads = every.where("segment = -1")
    classes = heads.where("class is not null").groupBy("class", "n").agg(F.min("doc_id").alias("first"))
    copies = heads.join(classes, ["class", "n"]).select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    sets = every.join(classes.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id", "segment"])
    sets.write.parquet(folder.table("classes"))
    sets = spark.read.parquet(folder.table("classes"))

    size = F.struct("n", "common", (F.col("common") - F.col("place")).alias("left"), *[F.col("parity")[k].alias(f"p{k}") for k in range(PARITIES)])
    seekers = (sets.where("segment = -1").select("doc_id", "n", "common", "parity", F.posexplode("shingles").alias("place", "shingle"))
               .select("doc_id", "shingle", size.alias("size")))
    # at the first shingle that two sets share, both need enough shared ones from there on
    near = (f"{100 + percent} * least(sa.{{}}, sb.{{}}) >= {percent} * (sa.n + sb.n) and {100 + percent} * (sa.n + sb.n - ("
            + " + ".join(f"bit_count(sa.p{k} ^ sb.p{k})" for k in range(PARITIES)) + f")) >= {2 * percent} * (sa.n + sb.n)")
    by_chance = F.struct(F.xxhash64("doc_id", "shingle").alias("draw"), "doc_id", "size")
    leaders = seekers.groupBy("shingle").agg(F.min(by_chance).alias("l"), F.count("*").alias("many")).where("many > 1")
    buckets = seekers.join(leaders, "shingle").select("shingle", "doc_id", "size", "l")
    buckets.write.parquet(folder.table("buckets"))
    buckets = spark.read.parquet(folder.table("buckets"))
    pairs = buckets.select(F.col("l.doc_id").alias("a"), F.col("doc_id").alias("b"), F.col("l.size").alias("sa"), F.col("size").alias("sb")).where("a <> b").where(near.format("common", "common")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    _linked(pairs, sets, percent).write.parquet(folder.table("links-0"))
    links = spark.read.parquet(folder.table("links-0"))

    found = connected_components(links, folder, "first")
    apart = (buckets.join(found.select(F.col("node").alias("doc_id"), "component"), "doc_id", "left")
             .select("shingle", "doc_id", "size", F.coalesce("component", "doc_id").alias("of")))
    mixed = apart.groupBy("shingle").agg(F.min("of").alias("low"), F.max("of").alias("high")).where("low <> high").select("shingle")
    apart = apart.join(mixed, "shingle", "left_semi")
    one, two = (apart.select("shingle", F.col("doc_id").alias(x), F.col("size").alias(f"s{x}"), F.col("of").alias(f"of_{x}")) for x in "ab")
    rest = one.join(two, "shingle").where("a < b and of_a <> of_b").where(near.format("left", "left")).select("a", "b").distinct().join(pairs, ["a", "b"], "left_anti")
    _linked(rest, sets, percent).write.parquet(folder.table("links-1"))
    every_link = links.unionByName(spark.read.parquet(folder.table("links-1"))).unionByName(copies.where("a <> b"))
    members = connected_components(every_link, folder, "all")
    (heads.join(members.withColumnRenamed("node", "doc_id"), "doc_id", "left")
     .select(F.expr(f"nullif(doc_id, {(1 << 63) - 1}L)").alias("doc_id"), F.col("n").alias("n_shingles"),
             F.expr(f"nullif(coalesce(component, doc_id), {(1 << 63) - 1}L)").alias("component_id"))
     .write.parquet(folder.table("groups")))
    folder.release("sets", "classes", "buckets", "links-0", "links-1")
    return spark.read.parquet(folder.table("groups"))
