"""Seeded, partition-independent sampling and entity splits.

Random choices hash a seed with the row's key (``xxhash64``), so the same
seed and keys always give the same choice regardless of row order,
partitioning or retries -- unlike ``rand(seed)``, which depends on both.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.operators.ordering import with_global_position


def seeded_hash(seed: int, keys: Sequence[str | Column]) -> Column:
    """A 64-bit hash of the seed and the key columns."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.xxhash64(F.lit(int(seed)), *cols)


def sample_n(df: DataFrame, keys: Sequence[str], n: int, seed: int = 42) -> DataFrame:
    """Exactly min(n, N) rows without replacement: the n smallest seeded hashes.

    The top-n is a bounded ``TakeOrderedAndProject``: each task keeps its own
    n best rows and only those are merged, so no task holds the input.
    """
    h = seeded_hash(seed, keys)
    return df.withColumn("_h", h).orderBy("_h", *keys).limit(n).drop("_h")


def group_split(entities: DataFrame, entity: str, train_fraction: float = 0.8, seed: int = 123) -> DataFrame:
    """Assign each distinct entity to 'train' or 'test': exactly round(f*n) train.

    Entities are ranked by a seeded hash of their code (ties by code) through
    the distributed global numbering, so no single task sees all entities.
    """
    keys = entities.select(entity).distinct()
    ranked = with_global_position(keys.withColumn("_h", seeded_hash(seed, [entity])), ["_h", entity], name="_r")
    n = ranked.count()
    n_train = int(math.floor(train_fraction * n + 0.5))
    return ranked.select(entity, F.when(F.col("_r") <= n_train, F.lit("train")).otherwise(F.lit("test")).alias("split"))


def group_kfold(entities: DataFrame, entity: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Assign entities to k near-equal folds; larger folds get the lower numbers.

    With n entities ranked 1..n by a seeded hash, fold = (rank - 1) // size
    for the first (n mod k) folds of size ceil(n/k), and the rest of size floor(n/k).
    """
    keys = entities.select(entity).distinct()
    ranked = with_global_position(keys.withColumn("_h", seeded_hash(seed, [entity])), ["_h", entity], name="_r")
    n = ranked.count()
    base, extra = divmod(n, k)
    big = extra * (base + 1)
    r0 = F.col("_r") - 1
    fold = F.when(r0 < big, F.floor(r0 / F.lit(base + 1))).otherwise(
        F.lit(extra) + F.floor((r0 - F.lit(big)) / F.lit(max(base, 1)))
    )
    return ranked.select(entity, fold.cast("int").alias("fold"))


def tail_holdout(df: DataFrame, order: Sequence[str], fraction: float = 0.9) -> DataFrame:
    """Position rows in ``order``; the first floor(fraction*n) are kept, the rest are holdout."""
    pos = with_global_position(df, list(order), name="position")
    n = pos.count()
    cut = int(fraction * n)
    return pos.withColumn("holdout", F.col("position") > F.lit(cut))
