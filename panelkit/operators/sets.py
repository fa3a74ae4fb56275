"""Sorts, top-k and set operations on key lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_rows(df: DataFrame, keys: Sequence[str], descending: Sequence[bool] | None = None, within_partitions: bool = False) -> DataFrame:
    """Multi-key sort with nulls last; ``within_partitions`` sorts each partition only (no shuffle)."""
    descending = list(descending or [False] * len(keys))
    order = [F.col(k).desc_nulls_last() if d else F.col(k).asc_nulls_last() for k, d in zip(keys, descending)]
    return df.sortWithinPartitions(*order) if within_partitions else df.orderBy(*order)


def top_k(df: DataFrame, by: str, k: int = 20, tie_keys: Sequence[str] = ()) -> DataFrame:
    """The k rows with the largest ``by`` (ties broken by ``tie_keys``); each task keeps its own top k."""
    return df.orderBy(F.col(by).desc_nulls_last(), *[F.col(t).asc() for t in tie_keys]).limit(k)


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Append rows matching columns by name; missing columns become null; duplicates kept."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def except_keys(all_keys: DataFrame, taken: DataFrame) -> DataFrame:
    """Keys in ``all_keys`` but not in ``taken`` (e.g. test communes = all minus training)."""
    return all_keys.subtract(taken)


def intersect_keys(a: DataFrame, b: DataFrame) -> DataFrame:
    """Keys present in both lists (empty for disjoint splits)."""
    return a.intersect(b)
