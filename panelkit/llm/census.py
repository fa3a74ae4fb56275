"""Which hashed names of a corpus also occur elsewhere, without a row per name.

Documents are first put into packs of a few megabytes, kept in a table that is
bucketed by pack, so later passes over the texts need no shuffle. Each pack sends
its distinct names, cut by value into ranges, and a task per range compares what
all packs have sent. The answer is one byte for each name, in the order sent; a
pack that computes its names again can read it off.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.session import RunFolder

PACK_BYTES = 2_000_000
PACK_ROWS = 60_000
MESSAGE = "range int, pack long, kind int, names binary, owners binary"
REPLY = "pack long, kind int, range int, answer binary"
#: Names that one range gets, about.
RANGE_NAMES = 2_000_000


def pack_documents(docs: DataFrame, folder: RunFolder, text: str = "text") -> DataFrame:
    """Write (pack, doc_id, text) as a table bucketed by pack.

    A pack holds up to PACK_BYTES of text, or one longer text. Null texts become
    empty; null ids sort after all others and come back as null.
    """
    spark = docs.sparkSession

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack, size, rows = TaskContext.get().partitionId() << 32, 0, 0
        for batch in batches:
            lengths = batch.column(2).to_numpy(zero_copy_only=False)
            packs = np.empty(len(lengths), dtype=np.int64)
            for i, n in enumerate(lengths.tolist()):
                if rows and (size + n > PACK_BYTES or rows == PACK_ROWS):
                    pack, size, rows = pack + 1, 0, 0
                packs[i], size, rows = pack, size + n, rows + 1
            yield pa.RecordBatch.from_arrays([pa.array(packs), batch.column(0), batch.column(1)], names=["pack", "doc_id", "text"])

    value = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc_id"), value.alias("text"), F.octet_length(value).alias("n"))
    name = f"packs_{uuid.uuid4().hex}"
    (rows.mapInArrow(number, "pack long, doc_id long, text string").write.format("parquet").option("compression", "zstd")
     .bucketBy(partitions(docs), "pack").sortBy("pack").option("path", folder.table("packs")).saveAsTable(name))
    packed = spark.table(name).select("pack", "doc_id", "text")
    packed.schema  # resolved here, so that the name can go; the files stay
    spark.sql(f"DROP TABLE {name}")
    return packed


def partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def range_count(packed: DataFrame, names_per_byte: float) -> int:
    """Ranges for a corpus, so that what one of them gets doesn't grow with it."""
    size = packed.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(2 * partitions(packed), int(size * names_per_byte / RANGE_NAMES) + 1)


def cut(names: np.ndarray, ranges: int) -> np.ndarray:
    """Where each range begins in sorted distinct names, and their end."""
    edges = np.arange(1, ranges, dtype=np.uint64) * np.uint64((1 << 64) // ranges)
    return np.concatenate([[0], np.searchsorted(names, edges), [len(names)]])


def messages(pack: int, kind: int, names: np.ndarray, ranges: int, width: int, owners: np.ndarray | None = None) -> list[tuple]:
    """Rows of MESSAGE for the sorted distinct names of a pack.

    The last ``width`` bytes of each name are sent; the range stands for the first
    bits. Four bytes do where a rare false match costs only time.
    """
    at, out = cut(names, ranges), []
    low = np.ascontiguousarray(names, dtype="<u8").view(np.uint8).reshape(-1, 8)[:, :width] if len(names) else None
    for k in np.flatnonzero(at[1:] > at[:-1]).tolist():
        part = slice(at[k], at[k + 1])
        who = None
        if owners is not None:
            ids, which = np.unique(owners[part], return_inverse=True)
            who = np.int64(len(ids)).tobytes() + ids.astype(np.int64).tobytes() + which.astype(np.uint16).tobytes()
        out.append((k, pack, kind, low[part].tobytes(), who))
    return out


def table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_arrays([pa.array([r[k] for r in rows], f.type) for k, f in enumerate(schema)], schema=schema)


MESSAGE_SCHEMA = pa.schema([("range", pa.int32()), ("pack", pa.int64()), ("kind", pa.int32()), ("names", pa.binary()), ("owners", pa.binary())])
REPLY_SCHEMA = pa.schema([("pack", pa.int64()), ("kind", pa.int32()), ("range", pa.int32()), ("answer", pa.binary())])


def compare(sent: DataFrame, widths: dict[int, int]) -> DataFrame:
    """Answer MESSAGE rows with REPLY rows.

    Without owners a name's byte is the number of packs that sent it, 255 at most.
    With owners it is 1 if a pack sent it with a smaller owner, else 0.
    """

    def answer(key: tuple, group: pa.Table) -> pa.Table:
        k, kind = key[0].as_py(), key[1].as_py()
        width, blobs = widths[kind], group.column("names").to_pylist()
        sizes = np.array([len(b) // width for b in blobs])
        names = np.zeros((sizes.sum(), 8), dtype=np.uint8)
        names[:, :width] = np.frombuffer(b"".join(blobs), dtype=np.uint8).reshape(-1, width)
        names = names.view("<u8").ravel()
        order = np.argsort(names, kind="stable")
        new = np.concatenate([[True], names[order][1:] != names[order][:-1]])
        first = np.flatnonzero(new)
        run = np.cumsum(new) - 1
        out = np.empty(len(names), dtype=np.uint8)
        owners = group.column("owners").to_pylist()
        if owners[0] is None:
            out[order] = np.minimum(np.diff(np.append(first, len(names))), 255)[run]
        else:
            ids = np.empty(len(names), dtype=np.int64)
            at = 0
            for blob, n in zip(owners, sizes.tolist(), strict=True):
                count = int(np.frombuffer(blob, np.int64, 1)[0])
                ids[at : at + n] = np.frombuffer(blob, np.int64, count, 8)[np.frombuffer(blob, np.uint16, n, 8 + 8 * count)]
                at += n
            ids = ids[order]
            out[order] = ids > np.minimum.reduceat(ids, first)[run]
        ends = np.cumsum(sizes)
        return pa.Table.from_arrays([
            group.column("pack"), pa.array(np.full(len(sizes), kind, np.int32)), pa.array(np.full(len(sizes), k, np.int32)),
            pa.array([out[e - n : e].tobytes() for e, n in zip(ends.tolist(), sizes.tolist(), strict=True)], pa.binary())], schema=REPLY_SCHEMA)

    return sent.groupBy("range", "kind").applyInArrow(answer, REPLY)


def answers(replies: pa.Table, kind: int) -> np.ndarray:
    """The bytes that answer a pack's sorted distinct names of one kind."""
    mine = [(r["range"], r["answer"]) for r in replies.filter(pc.equal(replies.column("kind"), kind)).select(["range", "answer"]).to_pylist()]
    return np.frombuffer(b"".join(b for _, b in sorted(mine)), dtype=np.uint8)
