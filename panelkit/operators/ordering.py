"""Global row positions, prefix sums and exact order statistics without a single-task window.

An unpartitioned window would pull every row into one task. Instead the rows
are range-partitioned and sorted on a total order, numbered inside each
partition, and shifted by the row counts of the partitions before them. Only
one small row per partition reaches the driver. The numbered frame is
checkpointed to the shared checkpoint folder so the counts and the numbering
are taken from the same materialised data even if a task is retried.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.session import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def _order_cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def _running_sums(sums: Sequence[str]):
    """Per-partition running sums over rows in their current (sorted) order."""

    def run(batches):
        carry = {c: 0.0 for c in sums}
        for pdf in batches:
            for c in sums:
                cum = pdf[c].fillna(0.0).cumsum() + carry[c]
                pdf[f"_cum_{c}"] = cum
                if len(cum):
                    carry[c] = float(cum.iloc[-1])
            yield pdf

    return run


def with_global_position(
    df: DataFrame,
    order: Sequence[str | Column],
    name: str = "position",
    sums: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based position in ``order`` (which must be a total order) and,
    for each column in ``sums``, its running sum up to and including the row
    (``cum_<col>``; nulls add nothing)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n_parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = _order_cols(order)
    numbered = df.repartitionByRange(n_parts, *cols).sortWithinPartitions(*cols)
    if sums:
        # Sequential per-partition logic: the rows stay where the range
        # partitioning put them, and Arrow batches carry the running total.
        schema = T.StructType(list(numbered.schema.fields) + [T.StructField(f"_cum_{c}", T.DoubleType()) for c in sums])
        numbered = numbered.mapInPandas(_running_sums(list(sums)), schema)
    numbered = (
        numbered.withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS)))
        .checkpoint(eager=True)
    )

    # One small row per partition, counted once however often the result is read.
    totals = numbered.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("_cnt"), *[F.max_by(f"_cum_{c}", "_local").alias(f"_tot_{c}") for c in sums]
    ).collect()

    def shift(total: str, kind: str) -> Column:
        """What the partitions before a row's own add up to."""
        of = {r["_pid"]: r[total] for r in totals}
        before = [0, *accumulate(of.get(i, 0) for i in range(max(of, default=0)))]
        return F.element_at(F.lit(before).cast(f"array<{kind}>"), F.col("_pid") + 1)

    extra = [(F.col(f"_cum_{c}") + shift(f"_tot_{c}", "double")).alias(f"cum_{c}") for c in sums]
    return numbered.select(*df.columns, (shift("_cnt", "bigint") + F.col("_local") + 1).alias(name), *extra)


def exact_quantiles(
    long_df: DataFrame, group: str, value: str, probs: Sequence[float]
) -> DataFrame:
    """Linear-interpolation quantiles (position p*(n-1), 0-based) per group.

    Rows are counted per distinct value first, so a value that most rows share is
    one row from then on. Running totals of the counts in (group, value) order say
    which positions a value takes. Groups are variables, few enough to broadcast.
    Returns ``(group, prob, quantile)``.
    """
    counts = long_df.filter(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).cast("double").alias("_count"))
    upto = with_global_position(counts, [group, value], name="_place", sums=["_count"])
    bounds = upto.groupBy(group).agg(F.min(F.col("cum__count") - F.col("_count")).alias("_before"), F.sum("_count").alias("_n"))
    targets = bounds.select(group, "_before", "_n", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("prob")).select(
        group, "prob", "_before", (F.col("prob") * (F.col("_n") - 1)).alias("_at")
    )
    # The value at a position is the smallest one whose running total exceeds it.
    reached = F.col("cum__count") - F.col("_before")
    found = upto.join(F.broadcast(targets), group).groupBy(group, "prob", "_at").agg(
        F.min(F.when(reached > F.floor("_at"), F.col(value))).alias("_low"),
        F.min(F.when(reached > F.ceil("_at"), F.col(value))).alias("_high"),
    )
    frac = F.col("_at") - F.floor("_at")
    return found.select(group, "prob", (F.col("_low") + frac * (F.col("_high") - F.col("_low"))).alias("quantile"))
