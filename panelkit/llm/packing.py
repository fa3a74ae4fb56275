"""Packs tokenised documents into training sequences of a fixed length, leaving few gaps.

A document longer than a sequence is cut into full sequences and one shorter piece;
only these pieces, and the shorter documents, have to be packed. They are dealt out to
groups by chance, and a task packs each group best-fit decreasing. Dual-feasible
functions give a number of sequences that no packing of the group can undercut: where
the group needs no more, it is done. The other groups release the sequences that
have gaps, exchange their pieces and pack again, until that saves nothing more.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.session import RunFolder

#: How byte-level vocabularies split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces that one task packs, about.
GROUP = 100_000
#: Longer texts are encoded in slices of about so many characters.
SLICE = 200_000
#: Pieces are handed on in batches of about so many tokens.
BATCH_TOKENS = 1_000_000
#: Bounds try so many thresholds and roundings at most; more of them rarely say more.
THRESHOLDS, ROUNDINGS = 256, 24

_BORDER = re.compile(r"(?<=\S) (?=\S)")
_PIECES = pa.schema([("piece_id", pa.int64()), ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])
_PLACES = pa.schema([("piece_id", pa.int64()), ("length", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("open", pa.bool_())])


def read_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Byte strings and special tokens of a byte-level BPE vocabulary in a tokenizer's JSON file.

    The file writes bytes as letters: printable ones as themselves, the others as
    the letters from code 256 on.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    if spec["model"]["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"]:
        raise ValueError(f"{path} holds no plain byte-level BPE vocabulary")
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(plain)))}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    return {bytes(letters[c] for c in t): k for t, k in spec["model"]["vocab"].items() if t not in special}, special


def _slices(text: str) -> Iterator[str]:
    """A long text in slices that are cut where tokens end anyway: at a single space between words."""
    at = 0
    while len(text) - at > SLICE:
        border = _BORDER.search(text, at + SLICE)
        if not border:
            break
        yield text[at : border.start()]
        at = border.start()
    yield text[at:]


def cut_documents(docs: DataFrame, vocabulary: str, size: int, end: int) -> DataFrame:
    """(piece_id, doc_id, piece, start, length, ids): documents as tokens, in pieces of at most ``size``.

    ``ids`` holds unsigned 32-bit numbers, little-endian. All pieces but the first of
    a document are full.
    """
    known = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, special = known.value
        encoding = tiktoken.Encoding("documents", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        piece_id, rows, held = TaskContext.get().partitionId() << 40, [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                parts = [encoding.encode_to_numpy(s, allowed_special="all") for s in _slices(text.as_py() or "")]
                ids = np.concatenate([*parts, [end]]).astype("<u4")
                stops = np.arange(len(ids) % size or size, len(ids) + 1, size).tolist()
                for k, (a, b) in enumerate(zip([0, *stops], stops, strict=False)):
                    rows.append((piece_id, doc_id, k, a, b - a, ids[a:b].tobytes()))
                    piece_id, held = piece_id + 1, held + b - a
                if held >= BATCH_TOKENS:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _PIECES, strict=True)], schema=_PIECES)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _PIECES, strict=True)], schema=_PIECES)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, "piece_id long, doc_id long, piece int, start long, length long, ids binary")


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece: the longest first, each into the fullest bin that has room."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms, used = 0, 0  # rooms: bit k is set if a bin has room for exactly k
    order = np.argsort(-lengths, kind="stable")
    for i, n in zip(order.tolist(), lengths[order].tolist(), strict=True):
        enough = rooms >> n
        if enough:
            room = n + (enough & -enough).bit_length() - 1
            b = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, b, used = size, used, used + 1
        bins[i], offsets[i] = b, size - room
        if room > n:
            with_room[room - n].append(b)
            rooms |= 1 << (room - n)
    return bins, offsets


def least_bins(lengths: np.ndarray, size: int) -> int:
    """A number of bins that no packing can undercut.

    A dual-feasible function changes lengths so that whatever fits into a bin still
    does; the changed total then needs as many bins at least. Tried are functions that
    raise long pieces to a whole bin and drop those that would fit beside them, and
    each of these followed by roundings to multiples of 1/2, 1/3 and so on.
    """
    x, many = np.unique(lengths, return_counts=True)
    small = np.append(0, x[x <= size // 2])
    small = small[np.unique(np.linspace(0, len(small) - 1, THRESHOLDS).astype(int))][:, None]
    raised = np.where(x > size - small, size, np.where(x < small, 0, x))
    best = -(-(raised @ many).max() // size)
    for k in range(1, ROUNDINGS + 1):
        rounded = np.where((k + 1) * raised % size == 0, k * raised, (k + 1) * raised // size * size)
        best = max(best, -(-(rounded @ many).max() // (k * size)))
    return int(best)


def pack_pieces(pieces: DataFrame, size: int, folder: RunFolder) -> DataFrame:
    """(piece_id, sequence_id, offset) for pieces (piece_id, length) of 1 to ``size`` tokens."""
    spark = pieces.sparkSession

    def pack(turn: int):
        def packed(key: tuple, rows: pa.Table) -> pa.Table:
            lengths = rows.column("length").to_numpy()
            bins, offsets = best_fit_decreasing(lengths, size)
            filled = np.bincount(bins, lengths).astype(np.int64)
            # a group that needs the fewest sequences possible gives away only its emptiest one
            done = len(filled) == least_bins(lengths, size)
            is_open = np.arange(len(filled)) == filled.argmin() if done else filled < size
            return pa.Table.from_arrays([
                rows.column("piece_id"), rows.column("length"), pa.array(((turn << 23) + key[0].as_py() << 32) + bins),
                pa.array(offsets), pa.array(is_open[bins])], schema=_PLACES)

        return packed

    waiting, closed, turn, needed = pieces, [], 0, None
    while True:
        groups = max(1, -(-waiting.count() // GROUP))
        dealt = waiting.select("piece_id", "length", F.pmod(F.xxhash64("piece_id", F.lit(turn)), F.lit(groups)).alias("group"))
        dealt.groupBy("group").applyInArrow(pack(turn), "piece_id long, length long, sequence_id long, offset long, open boolean").write.parquet(folder.table(f"packed-{turn}"))
        places = spark.read.parquet(folder.table(f"packed-{turn}"))
        used = places.where("offset = 0").agg(F.count("*"), F.count_if("open")).first()
        if needed is not None and used[0] >= needed:
            closed.append(waiting)
            break
        if groups == 1:
            closed.append(places)
            break
        closed.append(places.where("not open"))
        waiting, needed, turn = places.where("open"), used[1], turn + 1
    result = closed[0]
    for more in closed[1:]:
        result = result.unionByName(more)
    return result.select("piece_id", "sequence_id", "offset")


def pack_documents(docs: DataFrame, vocabulary: str, size: int = 1024, end: int = 2) -> DataFrame:
    """(doc_id, piece, start, length, ids, sequence_id, offset) for every piece of every document.

    ``docs`` has doc_id and text; other columns are ignored. ``vocabulary`` is a JSON
    file of a byte-level BPE tokenizer. Each document ends with the token ``end``, so
    an empty or null text is that token alone. Documents of more than ``size`` tokens are
    cut, and all their pieces but the first fill a sequence. ``start`` counts the
    document's tokens before the piece, ``offset`` the sequence's. Rows that share a
    doc_id or have none are documents of their own; without rows the result is empty.
    """
    folder = RunFolder(docs.sparkSession, "packing")
    cut_documents(docs, vocabulary, size, end).write.option("compression", "zstd").parquet(folder.table("pieces"))
    pieces = docs.sparkSession.read.parquet(folder.table("pieces"))
    full = pieces.where(F.col("length") == size).withColumn("sequence_id", -1 - F.col("piece_id")).withColumn("offset", F.lit(0).cast("long"))
    shorter = pieces.where(F.col("length") < size)
    packed = shorter.join(pack_pieces(shorter.select("piece_id", "length"), size, folder), "piece_id")
    return full.unionByName(packed).drop("piece_id")


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids, starts): whole sequences, and where in them documents' pieces begin."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    whole = F.aggregate("parts", F.lit(b""), lambda a, p: F.concat(a, p["ids"]))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select("sequence_id", whole.alias("ids"), F.col("parts.offset").alias("starts"))
