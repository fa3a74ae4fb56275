"""Exact repeats of long byte strings across documents, by difference-cover suffix sorting.

Sorting every suffix of a corpus would shuffle many times its size. A difference
cover makes a part of the suffixes enough: its positions are such that any two
places have a common distance of less than PERIOD at which both are sampled.
So if two documents share a string of LENGTH bytes, they share the string of
LENGTH - PERIOD + 1 bytes at a sampled suffix of each.

1. Sampled suffixes are named by the hash of those bytes and sorted by name.
   A stretch without a name that occurs twice holds no repeat.
2. The names of a stretch are named again: runs of suffixes between content-defined
   cuts. A run that a smaller document has too is settled as a whole.
3. The remaining suffixes are merged in: sorted by their first LENGTH bytes, neighbours
   with equal ones are repeats, and the smallest document of them keeps its copy.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm import census
from panelkit.llm.hashing import Stretches, flatten, mix
from panelkit.session import RunFolder

LENGTH = 50
PERIOD = 31
#: A perfect difference set: every distance modulo 31 lies between two of its members.
COVER = np.array([1, 5, 11, 24, 25, 27])
#: Runs have about so many suffixes; a power of two.
RUN = 64
SAMPLED, RUNS, SUFFIXES = 0, 1, 2
WIDTHS = {SAMPLED: 4, RUNS: 8, SUFFIXES: 7}


def _begins(ordered: np.ndarray) -> np.ndarray:
    """Where each value begins in a sorted array."""
    new = np.ones(len(ordered), dtype=bool)
    new[1:] = ordered[1:] != ordered[:-1]
    return new


class _Pack:
    """The texts of a pack, and the names of their suffixes."""

    def __init__(self, rows: pa.Table):
        self.ids = rows.column("doc_id").to_numpy()
        self.data, self.starts = flatten(rows.column("text"))
        self.size = len(self.data)
        stretches = Stretches(self.data)
        self.names = stretches.windows(LENGTH)
        whole = self._within(LENGTH)[: len(self.names)]
        self.whole = whole
        sampled = (np.arange(0, self.size, PERIOD)[:, None] + COVER).ravel()
        short = LENGTH - PERIOD + 1
        sampled = sampled[sampled + short <= self.size]
        self.sampled = sampled[self._within(short)[sampled]]
        self.sampled_names = stretches.at(self.sampled, self.sampled + short)
        self.at = np.flatnonzero(whole)
        self.doc = np.repeat(np.arange(len(self.ids), dtype=np.int32), np.diff(self.starts))[self.at]
        values = self.names[self.at]
        cut = (values & np.uint64(RUN - 1)) == 0
        if len(cut):
            cut[0] = True
            cut[1:] |= self.doc[1:] != self.doc[:-1]
        self.run_starts = np.flatnonzero(cut)
        lengths = np.diff(np.append(self.run_starts, len(values)))
        self.run_of = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        sums = np.add.reduceat(mix(values), self.run_starts) if len(values) else np.zeros(0, np.uint64)
        self.run_names = mix(sums + lengths.astype(np.uint64))

    def _within(self, size: int) -> np.ndarray:
        """Positions from which ``size`` bytes lie in one text."""
        fits = np.ones(self.size, dtype=bool)
        for back in range(1, size):
            at = self.starts[1:] - back
            fits[at[at >= 0]] = False
        return fits

    def first_owner(self, names: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted distinct names, the smallest id that has each, and the place of each given name."""
        order = np.argsort(names)
        ordered = names[order]
        new = _begins(ordered)
        first, place = np.flatnonzero(new), np.empty(len(names), dtype=np.int64)
        place[order] = np.cumsum(new) - 1
        owner = np.minimum.reduceat(self.ids[docs[order]], first) if len(names) else np.zeros(0, np.int64)
        return ordered[first], owner, place

    def settle(self, replies: pa.Table) -> None:
        """``later``: suffixes in a run that a smaller document has; ``open``: those still to compare."""
        order = np.argsort(self.sampled_names)
        new = _begins(self.sampled_names[order])
        twice = (census.answers(replies, SAMPLED) > 1) | (np.diff(np.append(np.flatnonzero(new), len(new))) > 1)
        hits = self.sampled[order[twice[np.cumsum(new) - 1]]]
        step = np.zeros(self.size + 1, dtype=np.int32)
        np.add.at(step, np.maximum(hits - PERIOD + 1, 0), 1)
        np.add.at(step, hits + 1, -1)
        near = np.cumsum(step)[self.at] > 0
        docs = self.doc[self.run_starts]
        _, owner, place = self.first_owner(self.run_names, docs)
        smaller = (census.answers(replies, RUNS)[place] > 0) | (owner[place] < self.ids[docs])
        self.later = smaller[self.run_of] if len(self.at) else np.zeros(0, bool)
        self.open = np.flatnonzero(near & ~self.later)

    def removed(self, replies: pa.Table) -> np.ndarray:
        """Bytes that repeats cover."""
        _, owner, place = self.first_owner(self.names[self.at[self.open]], self.doc[self.open])
        repeats = self.later.copy()
        repeats[self.open] = (census.answers(replies, SUFFIXES)[place] > 0) | (owner[place] < self.ids[self.doc[self.open]])
        starts = self.at[repeats]
        step = np.zeros(self.size + 1, dtype=np.int32)
        step[starts] += 1
        step[np.minimum(starts + LENGTH, self.size)] -= 1
        return np.cumsum(step)[:-1] > 0


def repeated_spans(docs: DataFrame, text: str = "text", keep_text: bool = False) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256[, text]) for every row of ``docs``.

    A byte is removed if a string of 50 bytes covers it that also starts in a
    document with a smaller doc_id. Strings are those of the UTF-8 input; they never
    cross documents and may overlap. A null text counts as empty. A null id is
    larger than all others; rows of equal id don't remove each other's text.

    With ``keep_text`` the remaining text comes along; there, a removed span ends at
    the borders of characters, so a character that is removed in part stays whole.
    """
    folder = RunFolder(docs.sparkSession, "repeats")
    packed = census.pack_documents(docs, folder, text)
    ranges = census.range_count(packed, 0.2)

    def first(key: tuple, rows: pa.Table) -> pa.Table:
        pack, k = _Pack(rows), key[0].as_py()
        sampled = np.sort(pack.sampled_names)
        names, owner, _ = pack.first_owner(pack.run_names, pack.doc[pack.run_starts])
        return census.table(census.messages(k, SAMPLED, sampled[_begins(sampled)], ranges, WIDTHS[SAMPLED])
                            + census.messages(k, RUNS, names, ranges, WIDTHS[RUNS], owner), census.MESSAGE_SCHEMA)

    def second(key: tuple, rows: pa.Table, replies: pa.Table) -> pa.Table:
        pack = _Pack(rows)
        pack.settle(replies)
        names, owner, _ = pack.first_owner(pack.names[pack.at[pack.open]], pack.doc[pack.open])
        return census.table(census.messages(rows.column("pack")[0].as_py(), SUFFIXES, names, ranges, WIDTHS[SUFFIXES], owner), census.MESSAGE_SCHEMA)

    def third(key: tuple, rows: pa.Table, replies: pa.Table) -> pa.Table:
        pack = _Pack(rows)
        pack.settle(replies)
        gone, out = pack.removed(replies), []
        for i, (a, b) in enumerate(zip(pack.starts[:-1].tolist(), pack.starts[1:].tolist(), strict=True)):
            mask, own = gone[a:b], pack.data[a:b]
            kept = own[~mask] if mask.any() else own
            spans = int(mask[:1].sum()) + int((mask[1:] & ~mask[:-1]).sum())
            row = [int(pack.ids[i]), b - a, int(mask.sum()), spans, hashlib.sha256(kept.tobytes()).hexdigest()]
            out.append((*row, _characters(own, mask)) if keep_text else tuple(row))
        return census.table(out, schema)

    fields = [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())]
    schema = pa.schema(fields + [("text", pa.string())] * keep_text)
    result = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", text string" * keep_text
    by_pack = packed.groupBy("pack")
    replies = folder.write(census.compare(by_pack.applyInArrow(first, census.MESSAGE), WIDTHS), "sampled")
    every = replies.unionByName(folder.write(census.compare(by_pack.cogroup(replies.groupBy("pack")).applyInArrow(second, census.MESSAGE), WIDTHS), "suffixes"))
    return by_pack.cogroup(every.groupBy("pack")).applyInArrow(third, result).withColumn("doc_id", F.expr(f"nullif(doc_id, {(1 << 63) - 1}L)"))


def _characters(data: np.ndarray, mask: np.ndarray) -> str:
    """The text that is left, with every character whose bytes aren't all removed."""
    if not mask.any():
        return data.tobytes().decode()
    begins = np.flatnonzero((data & 0xC0) != 0x80)
    whole = np.logical_and.reduceat(mask, begins)
    return data[~np.repeat(whole, np.diff(np.append(begins, len(data))))].tobytes().decode()
