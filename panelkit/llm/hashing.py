"""Vectorised hashing of the bytes and words of many texts at once.

Texts of a batch lie behind each other in one byte array. A running polynomial sum
modulo 2**64 then gives the hash of any stretch from two of its values. Equal
stretches get equal hashes wherever they lie; different ones collide about as
often as random 64-bit numbers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(20170101).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        table = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return table[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole number."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def flatten(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, and where each begins (one more entry for the end). Null: no bytes."""
    column = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[starts[0] : starts[-1]], starts - starts[0]


class Stretches:
    """Hashes of stretches of one byte array."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTES[data] * _power_table(_BASE, len(data)), out=self.sums[1:])
        self.inverse = _power_table(_INVERSE, len(data) + 1)

    def at(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])

    def windows(self, size: int) -> np.ndarray:
        """Hash of the ``size`` bytes from each position on that has as many."""
        n = max(len(self.sums) - size, 0)
        return mix((self.sums[size:] - self.sums[:n]) * self.inverse[:n]) if n else np.zeros(0, np.uint64)


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of texts (A-Z lower-cased, split at blanks and control spaces), and each text's first word."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    inside = ~_SPACE[data]
    first = np.zeros(len(data) + 1, dtype=bool)
    first[starts] = True
    begins = inside & (first[:-1] | ~np.concatenate([[False], inside[:-1]]))
    ends = inside & (first[1:] | ~np.concatenate([inside[1:], [False]]))
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Stretches(_FOLD[data]).at(begin, end) ^ mix((end - begin).astype(np.uint64)), np.searchsorted(begin, starts)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on that has as many."""
    n = max(len(words) - size + 1, 0)
    h = np.full(n, size, dtype=np.uint64)
    for k in range(size if n else 0):
        h = mix(h * np.uint64(_BASE) + words[k : k + n])
    return h


def shingle_sets(data: np.ndarray, starts: np.ndarray, size: int) -> list[np.ndarray]:
    """Sorted distinct shingles of each text; a text with fewer words has its whole sequence as one."""
    words, at = word_hashes(data, starts)
    every = shingle_hashes(words, size)
    out = []
    for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
        if b - a >= size:
            out.append(np.unique(every[a : b - size + 1]))
        else:
            out.append(shingle_hashes(words[a:b], b - a) if b > a else np.zeros(0, np.uint64))
    return out
