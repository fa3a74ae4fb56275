"""Keyed upserts from Structured Streaming into a restartable change-log table.

A streaming aggregation keeps the current value per key in the state store
(``max`` over a struct, so the result does not depend on micro-batch
boundaries or arrival order). In update mode each micro-batch emits only the
keys it changed; ``foreachBatch`` writes them into the ``batch_id`` partition
of the sink with dynamic partition overwrite, so a batch replayed after a
failure or restart replaces its own partition instead of adding rows. The
current table is the latest change per key, and ``compact`` writes it out.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def use_scalable_state(spark: SparkSession) -> None:
    """Keep large keyed state off the JVM heap (RocksDB) unless a provider is already configured."""
    current = spark.conf.get(STATE_PROVIDER_KEY, None)
    default = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    if current in (None, "", default):
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB)


def arrival_waves(df: DataFrame, order: str, waves: int = 2) -> list[DataFrame]:
    """Split a table into consecutive arrival waves by ``order`` (approximate quantile cut points).

    Rows without an arrival belong to the first wave.
    """
    num = F.unix_micros(order).cast("double") if isinstance(df.schema[order].dataType, T.TimestampType) else F.col(order).cast("double")
    keyed = df.withColumn("_arrival", num)
    cuts = keyed.approxQuantile("_arrival", [i / waves for i in range(1, waves)], 0.001) if waves > 1 else []
    edges = [None, *cuts, None]
    parts = []
    for lo, hi in zip(edges[:-1], edges[1:]):
        part = keyed
        if lo is not None:
            part = part.filter(F.col("_arrival") >= F.lit(lo))
        if hi is not None:
            early = F.col("_arrival") < F.lit(hi)
            part = part.filter(early | F.col("_arrival").isNull() if lo is None else early)
        parts.append(part)
    return parts


def land_files(part: DataFrame, order: str, folder: str, files: int = 4) -> None:
    """Write one arrival wave as files, each holding a contiguous slice of ``order``."""
    part.repartitionByRange(files, "_arrival").sortWithinPartitions("_arrival").drop("_arrival").write.parquet(folder)


def run_upsert_stream(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    transform: Callable[[DataFrame], DataFrame],
    changes_path: str,
    checkpoint_path: str,
    files_per_trigger: int = 1,
    on_batch: Callable[[DataFrame, int], None] | None = None,
) -> None:
    """Process every file now in ``source_dir`` and stop (``availableNow``).

    ``transform`` turns the raw stream into a keyed streaming aggregation. A
    later call with the same checkpoint resumes after the last committed file.
    """
    use_scalable_state(spark)
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(source_dir)
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, batch_id, changes_path)

    query = (
        transform(stream)
        .writeStream.outputMode("update")
        .foreachBatch(on_batch or write_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def write_changes(batch: DataFrame, batch_id: int, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a micro-batch's changed keys into its own ``batch_id`` partition (replay-safe)."""
    (
        batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, "batch_id")
        .parquet(path)
    )


def current_view(spark: SparkSession, changes_path: str, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Latest change per key across all committed batches."""
    changes = spark.read.parquet(changes_path)
    latest = F.max_by(F.struct(*cols), F.col("batch_id")).alias("_v")
    return changes.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in cols])


def compact(spark: SparkSession, changes_path: str, out_path: str, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Write the current table (one row per key) and read it back."""
    current_view(spark, changes_path, keys, cols).write.parquet(out_path)
    return spark.read.parquet(out_path).select(*keys, *cols)
