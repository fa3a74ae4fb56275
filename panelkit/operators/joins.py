"""Equi-joins of panels and per-entity dimension tables.

Joins state only the keys and the join type; Catalyst and adaptive execution
choose broadcast or sort-merge from measured sizes, so a dimension that
turns out large is shuffled rather than broadcast blindly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _suffix_clashes(left: DataFrame, right: DataFrame, keys: Sequence[str], suffixes=(".x", ".y")) -> tuple[DataFrame, DataFrame]:
    clash = [c for c in right.columns if c in left.columns and c not in keys]
    if not clash:
        return left, right
    left = left.withColumnsRenamed({c: f"{c}{suffixes[0]}" for c in clash})
    right = right.withColumnsRenamed({c: f"{c}{suffixes[1]}" for c in clash})
    return left, right


def left_join_dimensions(base: DataFrame, dims: Sequence[DataFrame], key: str, drop_repeated: Sequence[str] = ()) -> DataFrame:
    """Chain left joins on one key. Listed label columns repeated in a dimension are
    dropped from it; other clashing names get ``.x`` / ``.y`` suffixes."""
    out = base
    for d in dims:
        d = d.drop(*[c for c in drop_repeated if c in out.columns and c != key])
        out, d = _suffix_clashes(out, d, [key])
        out = out.join(d, key, "left")
    return out


def left_join_panel(left: DataFrame, right: DataFrame, keys: Sequence[str] = ("ninsee", "date")) -> DataFrame:
    """Left join on a composite (entity, day) key."""
    return left.join(right, list(keys), "left")


def full_join_all(frames: Sequence[DataFrame], keys: Sequence[str] | None = None) -> DataFrame:
    """Full outer join of two or more frames on ``keys`` (default: the columns they share)."""
    out = frames[0]
    for f in frames[1:]:
        on = list(keys) if keys else [c for c in f.columns if c in out.columns]
        out = out.join(f, on, "full")
    return out


def anti_join(left: DataFrame, right: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows of ``left`` with no match in ``right`` (e.g. communes with no census record)."""
    return left.join(right.select(*([key] if isinstance(key, str) else key)).distinct(), key, "left_anti")


def semi_join(df: DataFrame, keys: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key appears in ``keys``."""
    return df.join(keys, on, "left_semi")


def right_join_keys(df: DataFrame, keys: DataFrame, left_on: str, right_on: str) -> DataFrame:
    """Attach a key list with a different key name; a listed key without data yields one null row."""
    j = df.join(keys, df[left_on] == keys[right_on], "right")
    return j.withColumn(left_on, F.coalesce(df[left_on], keys[right_on])).drop(keys[right_on])


def inherit_wide(df: DataFrame, parents: DataFrame, key: str, child: str, parent: str, cols: Sequence[str], divide_cols: Sequence[str] = ()) -> DataFrame:
    """Children with missing values take their parent's; ``divide_cols`` are split by the
    parent's number of children (additive counts); children without a row get one."""
    links = parents.select(F.col(child).alias(key), F.col(parent).alias("_parent")).distinct()
    kids = links.groupBy("_parent").agg(F.count(F.lit(1)).alias("_kids"))
    par = df.select(F.col(key).alias("_parent"), *[F.col(c).alias(f"_p_{c}") for c in cols])
    fam = links.join(par, "_parent").join(kids, "_parent")
    merged = df.join(fam, key, "full")
    out = []
    for c in cols:
        pv = F.col(f"_p_{c}") / F.col("_kids") if c in divide_cols else F.col(f"_p_{c}")
        out.append(F.coalesce(F.col(c), pv).alias(c))
    rest = [c for c in df.columns if c not in cols and c != key]
    return merged.select(key, *rest, *out)
