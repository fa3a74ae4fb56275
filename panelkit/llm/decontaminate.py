"""Benchmark items that occur in documents, found by SimHash windows of the items' sizes.

A window has as many words as the item it is compared with. Windows whose shingles
are known from items well enough to reach the threshold get a SimHash fingerprint.
Fingerprints are looked up in blocks: of two that differ in at most RADIUS bits, one
block differs in at most one bit, so no item within that radius is missed. A weighted
Jaccard similarity of the shingles then decides.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.hashing import flatten, shingle_hashes, word_hashes

BLOCKS = 8
#: Each of the 8 blocks could differ in 2 bits from 16 bits on.
RADIUS = 2 * BLOCKS - 1
#: Text of items that is sent to the tasks at once; a larger benchmark takes several passes.
ITEM_BYTES = 64_000_000
#: Text that a task hashes at once, and windows that it fingerprints at once.
TEXT_BYTES, WINDOWS = 4_000_000, 4096
_BITS = 2 ** np.arange(8, dtype=np.uint8)


def fingerprints(shingles: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash of ``size`` shingles from each start, as 8 bytes; a shingle counts as often as it occurs."""
    votes = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1)
    sums = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(votes, axis=0, dtype=np.int32)])
    return np.packbits(2 * (sums[starts + size] - sums[starts]) > size, axis=1)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity in which every shingle weighs as much as it occurs."""
    names, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = (np.bincount(p, minlength=len(names)) for p in (place[: len(a)], place[len(a) :]))
    return float(np.minimum(x, y).sum() / np.maximum(x, y).sum())


class ItemIndex:
    """Items by blocks of their fingerprints."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray, words: int, percent: int):
        self.percent = percent
        self.shingles: list[np.ndarray] = []
        #: For items of each shingle width: (size of an item in words) by shingle.
        self.sizes: dict[int, dict[int, set[int]]] = defaultdict(lambda: defaultdict(set))
        self.blocks: dict[tuple[int, int, int], list[int]] = defaultdict(list)
        hashes, at = word_hashes(*flatten(texts))
        for item, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist(), strict=True)):
            width = min(words, b - a)
            own = shingle_hashes(hashes[a:b], width) if width else np.zeros(0, np.uint64)
            self.shingles.append(own)
            if not width:
                continue
            for shingle in own.tolist():
                self.sizes[width][shingle].add(b - a)
            for block, value in enumerate(fingerprints(own, np.zeros(1, np.int64), len(own))[0]):
                for near in (value, *(value ^ _BITS)):
                    self.blocks[b - a, block, int(near)].append(item)
        self.sizes = {width: dict(by) for width, by in self.sizes.items()}
        self.known = {width: np.array(sorted(by), dtype=np.uint64) for width, by in self.sizes.items()}

    def find(self, data: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, float, int, int]]:
        """(text, item, similarity, first word, words) of the best window for each item in each text."""
        hashes, at = word_hashes(data, starts)
        for width, known in self.known.items():
            every = shingle_hashes(hashes, width)
            maybe = np.zeros(1 << 20, dtype=bool)
            maybe[known >> np.uint64(44)] = True
            places = np.flatnonzero(maybe[every >> np.uint64(44)])
            found = known[np.minimum(np.searchsorted(known, every[places]), len(known) - 1)] == every[places]
            hit = np.zeros(len(every), dtype=bool)
            hit[places[found]] = True
            for text in np.unique(np.searchsorted(at, places[found], side="right") - 1).tolist():
                own = slice(at[text], max(at[text], at[text + 1] - width + 1))
                if hit[own].any():
                    yield from ((text, *match) for match in self._in_text(every[own], hit[own], width))

    def _in_text(self, own: np.ndarray, hit: np.ndarray, width: int) -> list[tuple[int, float, int, int]]:
        best: dict[int, tuple[float, int, int]] = {}
        before = np.concatenate([[0], np.cumsum(hit)])
        for size in sorted(set().union(*(self.sizes[width][s] for s in np.unique(own[hit]).tolist()))):
            full = size - width + 1
            length = min(full, len(own))
            enough = (100 + self.percent) * (before[length:] - before[: len(before) - length]) >= self.percent * (length + full)
            windows = np.flatnonzero(enough)
            for k in range(0, len(windows), WINDOWS):
                part = windows[k : k + WINDOWS]
                for cut in np.split(part, np.flatnonzero(np.diff(part) > WINDOWS) + 1):
                    prints = fingerprints(own[cut[0] : cut[-1] + length], cut - cut[0], length)
                    for start, mark in zip(cut.tolist(), prints, strict=True):
                        self._compare(own[start : start + length], mark, size, start, length + width - 1, best)
        return [(item, *match) for item, match in sorted(best.items())]

    def _compare(self, window: np.ndarray, mark: np.ndarray, size: int, start: int, words: int, best: dict) -> None:
        for item in {i for block, value in enumerate(mark.tolist()) for i in self.blocks.get((size, block, value), ())}:
            alike = similarity(window, self.shingles[item])
            if 100 * alike >= self.percent - 1e-9 and alike > best.get(item, (0.0,))[0]:
                best[item] = (alike, start, words)


def find_items(docs: DataFrame, items: DataFrame, text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, item_id, similarity, first_word, n_words) where a document holds an item.

    A match is a stretch of as many words as the item has, or a whole shorter text,
    whose ``words``-word shingles have a weighted Jaccard similarity of ``percent``/100
    or more with the item's; the best one is given, the first of equals. Words are runs
    without blanks and control spaces, A-Z in lower case. An item with fewer words is
    one shingle. Null and empty texts hold nothing and are held nowhere. Repeated rows
    match by themselves; other columns are not read.
    """
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col(text).cast("string").alias("text")).where("text <> ''")
    passes = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    found = None
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).toArrow()
        matches = rows.mapInArrow(_matcher(docs, part, words, percent), "doc_id long, item_id long, similarity double, first_word long, n_words long")
        found = matches if found is None else found.unionByName(matches)
    return found


def _matcher(docs: DataFrame, items: pa.Table, words: int, percent: int):
    shared = docs.sparkSession.sparkContext.broadcast(items)
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("similarity", pa.float64()), ("first_word", pa.int64()), ("n_words", pa.int64())])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = shared.value.column("item_id").to_pylist()
        index = ItemIndex(shared.value.column("text"), words, percent)
        for batch in batches:
            at = 0
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy().astype(np.int64))
            while at < batch.num_rows:
                end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + TEXT_BYTES, side="right")))
                part = batch.slice(at, end - at)
                rows = [(part.column(0)[text].as_py(), ids[item], *rest) for text, item, *rest in index.find(*flatten(part.column(1)))]
                yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], f.type) for k, f in enumerate(schema)], schema=schema)
                at = end

    return match
