"""The trie of conversation prefixes: which conversations begin with the same turns.

A node is a sequence of turns that at least one conversation begins with. Turns are
hashed in blocks of a fixed length first. Conversations whose blocks agree so far are
one group, and within it those with the same next block are one row from then on, so
copies cost nothing more. Single turns are only looked at in blocks where a group
divides; elsewhere a block's turns are nodes as they are.

Each node belongs to the smallest conversation that goes through it. A conversation's
nodes are thus a chain, and totals over subtrees come from totals over chains: first
along the chains' own tree, by doubling distances, then backwards within each chain.

Hashes have 128 bits, so two different prefixes are one node only by a chance of
about one in 10**38 for each pair of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.operators.ordering import with_global_position
from panelkit.session import RunFolder

#: Turns of a block.
BLOCK = 16
#: Running totals take so many rows of a conversation at a time.
STRETCH = 4096
#: Ids of conversations that one row of text lists, at most.
LISTED = 4096

WORD = r"[^\x20\x09-\x0D]+"


def number_turns(turns: DataFrame, order: Sequence[str] = ("turn", "role", "text")) -> DataFrame:
    """``turns`` with ``place``: 1, 2, ... within each conv_id, missing values first.

    Rows are sorted in ranges over all tasks, so a conversation may be of any length.
    """
    at = with_global_position(turns, ["conv_id", *order], "place")
    first = at.groupBy("conv_id").agg((F.min("place") - 1).alias("before"))
    return at.join(first, "conv_id").withColumn("place", F.col("place") - F.col("before")).drop("before")


def _running(rows: DataFrame, total, values: Sequence[str], place: str, up: bool) -> DataFrame:
    """``rows`` with ``<value>_run``: the total of a conversation's rows before this one, or after it if not ``up``.

    Totals of whole stretches come first, so that no window holds a long conversation.
    """
    sort = F.asc if up else F.desc
    rows = rows.withColumn("stretch", F.floor(F.col(place) / STRETCH))
    others = lambda keys, by: Window.partitionBy(*keys).orderBy(sort(by)).rowsBetween(Window.unboundedPreceding, -1)
    whole = rows.groupBy("conv_id", "stretch").agg(*[total(v).alias(f"{v}_all") for v in values])
    whole = whole.select("conv_id", "stretch", *[total(f"{v}_all").over(others(["conv_id"], "stretch")).alias(f"{v}_far") for v in values])
    near = rows.select("*", *[total(v).over(others(["conv_id", "stretch"], place)).alias(f"{v}_near") for v in values])
    both = near.join(whole, ["conv_id", "stretch"])
    combine = (lambda a, b: a.bitwiseXOR(b)) if total is F.bit_xor else (lambda a, b: a + b)
    none = F.lit(0).cast("long")
    runs = [combine(F.coalesce(f"{v}_far", none), F.coalesce(f"{v}_near", none)).alias(f"{v}_run") for v in values]
    return both.select(*rows.columns, *runs).drop("stretch")


def _turn_hashes(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, a, b, words): a turn's role and text as two numbers of 60 bits, and the words of its text."""
    role, text = F.coalesce(F.col("role").cast("string"), F.lit("")), F.coalesce(F.col("text").cast("string"), F.lit(""))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    part = lambda start: F.conv(F.substring("digest", start, 15), 16, 10).cast("long")
    return (turns.where("conv_id is not null").select("conv_id", "turn", digest.alias("digest"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
            .select("conv_id", "turn", part(1).alias("a"), part(16).alias("b"), "words"))


def _xor(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda x, y: x.bitwiseXOR(y))


def _conversation_blocks(turns: DataFrame) -> DataFrame:
    """(conv_id, block, turns, a, b, p, q, is_last): hashed turns in blocks; (p, q) names all blocks before, (a, b) the block itself."""
    at = number_turns(_turn_hashes(turns), ["turn", "a", "b", "words"])
    last = at.groupBy("conv_id").agg(F.max("place").alias("last"))
    turn = F.struct("place", F.xxhash64("a", "place").alias("a"), F.xxhash64("b", "place").alias("b"), "words")
    blocks = (at.groupBy("conv_id", F.floor((F.col("place") - 1) / BLOCK).alias("block")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
              .withColumn("a", _xor(F.col("turns.a"))).withColumn("b", _xor(F.col("turns.b"))))
    after = _running(blocks, F.bit_xor, ["a", "b"], "block", up=True).join(last, "conv_id")
    return after.select("conv_id", "block", "turns", "a", "b", F.col("a_run").alias("p"), F.col("b_run").alias("q"), (F.element_at("turns.place", -1) == F.col("last")).alias("is_last"))


def _prefixes(blocks: DataFrame) -> DataFrame:
    """(depth, a, b, up_a, up_b, conv_id, n_convs, n_ends, words): nodes below the root; (a, b) names a prefix, (up_a, up_b) the one before."""
    blocks = blocks.groupBy("block", "p", "q", "a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.count_if("is_last").alias("n_ends"), F.any_value("turns").alias("turns"))
    groups = blocks.groupBy("block", "p", "q").agg((F.count("*") > 1).alias("divides"))
    upto = lambda of, start, n: _xor(F.slice(f"turns.{of}", 1, n)).bitwiseXOR(F.col(start))
    turn = lambda t, i: F.struct(
        t["place"].alias("depth"), upto("a", "p", i + 1).alias("a"), upto("b", "q", i + 1).alias("b"), upto("a", "p", i).alias("up_a"), upto("b", "q", i).alias("up_b"),
        F.when(i + 1 == F.size("turns"), F.col("n_ends")).otherwise(F.lit(0)).cast("long").alias("n_ends"), t["words"].alias("words"))
    each = blocks.join(groups, ["block", "p", "q"]).select("divides", "conv_id", "n_convs", F.explode(F.transform("turns", turn)).alias("t")).select("divides", "conv_id", "n_convs", "t.*")
    name = ["depth", "a", "b", "up_a", "up_b"]
    columns = [*name, "conv_id", "n_convs", "n_ends", "words"]
    divided = each.where("divides").groupBy(*name).agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("n_ends").alias("n_ends"), F.max("words").alias("words"))
    return each.where("not divides").select(*columns).unionByName(divided.select(*columns))


def _chain_totals(chains: DataFrame, folder: RunFolder) -> DataFrame:
    """(conv_id, leaves, saved) of each chain with all chains that branch off from it, near or far.

    ``chains`` has conv_id, up (the chain it branches off from), leaves and saved. After k
    steps the totals hold all chains fewer than 2**k branches away.
    """
    spark, step = chains.sparkSession, 0
    while True:
        chains.write.parquet(folder.table(f"chains-{step}"))
        now = spark.read.parquet(folder.table(f"chains-{step}"))
        far = now.where("up is not null")
        if far.isEmpty():
            return now.select("conv_id", "leaves", "saved")
        more = far.groupBy(F.col("up").alias("conv_id")).agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        further = now.select(F.col("conv_id").alias("up"), F.col("up").alias("further"))
        chains = now.join(more, "conv_id", "left").join(further, "up", "left").select(
            "conv_id", F.col("further").alias("up"), (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"), (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved"))
        step += 1


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and where each conversation ends.

    ``turns`` has a whole number conv_id, and turn, role and text; other columns are
    ignored. Turns go by ``turn``, missing ones first, and equal numbers by a hash of
    what is said; repeated rows are turns of their own. Null roles and texts count as
    empty. Rows without a conv_id belong to no conversation and are left out.
    ``conversations`` (conv_id) may name further ones that have no turn.

    Nodes: conv_id (the smallest conversation that begins with the node's turns) and
    depth (how many these are) tell nodes apart; parent_conv_id, n_convs, n_children,
    n_leaves and saved_tokens (words that need not be read again when a prefix is kept,
    both over the node's subtree), n_ends. The root has depth 0. Ends: conv_id, node_conv_id, depth.
    Without conversations there is no node.
    """
    spark, folder = turns.sparkSession, RunFolder(turns.sparkSession, "prefix-trie")
    known = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionByName(conversations.select("conv_id"))
    known.where("conv_id is not null").distinct().write.parquet(folder.table("conversations"))
    known = spark.read.parquet(folder.table("conversations"))
    _conversation_blocks(turns).write.parquet(folder.table("blocks"))
    blocks = spark.read.parquet(folder.table("blocks"))
    _prefixes(blocks).write.parquet(folder.table("prefixes"))
    prefixes = spark.read.parquet(folder.table("prefixes"))

    none = F.lit(0).cast("long")
    last = blocks.where("is_last").select("conv_id", F.element_at("turns.place", -1).alias("depth"), F.col("p").bitwiseXOR(F.col("a")).alias("a"), F.col("q").bitwiseXOR(F.col("b")).alias("b"))
    last = known.join(last, "conv_id", "left").select("conv_id", *[F.coalesce(c, none).alias(c) for c in ("depth", "a", "b")])
    root = last.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.count_if(F.col("depth") == 0).alias("n_ends")).where("n_convs > 0")
    root = root.select(*[none.alias(c) for c in ("depth", "a", "b", "up_a", "up_b")], "conv_id", "n_convs", "n_ends", none.alias("words"))
    every = prefixes.unionByName(root)
    parent = every.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    children = prefixes.groupBy((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.count("*").alias("n_children"))
    linked = every.join(parent, ["depth", "up_a", "up_b"], "left").join(children, ["depth", "a", "b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", none).alias("n_children"), "n_ends", ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    linked.withColumn("leaves", (F.col("n_children") == 0).cast("long")).write.parquet(folder.table("linked"))
    linked = spark.read.parquet(folder.table("linked"))

    chains = linked.groupBy("conv_id").agg(F.min(F.struct("depth", "parent_conv_id")).alias("top"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    tops = chains.select("conv_id", F.col("top.parent_conv_id").alias("up"), (F.col("top.depth") - 1).alias("depth"), "leaves", "saved")
    totals = _chain_totals(tops.select("conv_id", "up", "leaves", "saved"), folder)
    branches = tops.select("conv_id", "up", "depth").join(totals, "conv_id").groupBy(F.col("up").alias("conv_id"), "depth").agg(F.sum("leaves").alias("branch_leaves"), F.sum("saved").alias("branch_saved"))
    own = linked.join(branches, ["conv_id", "depth"], "left").withColumn("leaves", F.col("leaves") + F.coalesce("branch_leaves", none)).withColumn("saved", F.col("saved") + F.coalesce("branch_saved", none))
    nodes = _running(own, F.sum, ["leaves", "saved"], "depth", up=False).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", (F.col("leaves") + F.col("leaves_run")).alias("n_leaves"), (F.col("saved") + F.col("saved_run")).alias("saved_tokens"), "n_ends")
    return nodes, last.join(every.select("depth", "a", "b", F.col("conv_id").alias("node_conv_id")), ["depth", "a", "b"]).select("conv_id", "node_conv_id", "depth")


def digest_ends(ends: DataFrame) -> DataFrame:
    """(node_conv_id, depth, ends_sha256): SHA-256 of the ids of conversations that end at a node, in order and joined by commas.

    Any number of conversations may end at one node: their ids are joined in short lists
    first, and these are hashed one after the other.
    """
    key = ["node_conv_id", "depth"]
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    lists = ends.groupBy(*key, F.floor(F.col("conv_id") / LISTED).alias("part")).agg(ids.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest, done = None, None, []
        for batch in batches:
            for conv_id, depth, text in zip(*(batch.column(c).to_pylist() for c in ("node_conv_id", "depth", "ids")), strict=True):
                if (conv_id, depth) == node:
                    digest.update(b"," + text.encode())
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (conv_id, depth), hashlib.sha256(text.encode())
            yield _digests(done)
            done = []
        yield _digests([(*node, digest.hexdigest())] if node else [])

    return lists.repartition(*key).sortWithinPartitions(*key, "part").mapInArrow(digest, "node_conv_id long, depth long, ends_sha256 string")


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    fields = (("node_conv_id", pa.int64()), ("depth", pa.int64()), ("ends_sha256", pa.string()))
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, (_, t) in enumerate(fields)], [n for n, _ in fields])
