"""Delimited-text readers and writers, batch appends and run artefacts.

Readers take an explicit schema where the caller has one (no inference pass
over the data); writers never write an index column. Paths come from the
caller; nothing here deletes a path it did not create in the same call.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.functions.text import NULL_TOKENS, utc_day


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None, sep: str = ",") -> DataFrame:
    """Headed delimited text; with no schema, types are inferred (one extra pass)."""
    reader = spark.read.option("header", True).option("sep", sep)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


#: Texts keep their outer white space, and a line break inside quotes stays as it is.
_WHOLE_TEXTS = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"', "lineSep": "\n"}


def scan_delimited(spark: SparkSession, path: str, sep: str = ";", schema: T.StructType | str | None = None, trim: bool = True) -> DataFrame:
    """Semicolon files whose quoted fields may span lines, with surrounding spaces trimmed unless ``trim`` is false."""
    reader = (
        spark.read.option("header", True).option("sep", sep).option("multiLine", True).option("quote", '"')
        .option("escape", '"').option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", True)
    )
    # Only what is absent is null; a null value of "" would take in quoted empty texts too.
    reader = reader if trim else reader.options(nullValue="\0", **_WHOLE_TEXTS)
    reader = reader.schema(schema) if schema is not None else reader
    return reader.csv(path)


def null_tokens(df: DataFrame, cols: Sequence[str] | None = None, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Map empty text and the listed tokens to null in text columns."""
    cols = cols or [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.when((F.trim(F.col(c)) != "") & ~F.trim(F.col(c)).isin(list(tokens)), F.col(c)) for c in cols})


def explode_daily_series(df: DataFrame, key: str, start: str, step: str, end: str, arrays: Sequence[str]) -> DataFrame:
    """One row per element index of equally long arrays: the instant start + i*step below end."""
    z = df.select(key, start, step, end, F.posexplode(F.arrays_zip(*arrays)).alias("_i", "_v"))
    instant = F.col(start) + F.col("_i") * F.col(step)
    return z.filter(instant < F.col(end)).select(
        key, F.timestamp_seconds(instant).alias("instant"), utc_day(instant).alias("date"), *[F.col("_v")[a].alias(a) for a in arrays]
    )


def append_batches(df: DataFrame, key: str, run, name: str, batch_size: int = 25, start_batch: int = 0) -> DataFrame:
    """Number keys in code order into fixed-size batches and write batches >= start_batch
    into the run folder's table ``name`` (a ``panelkit.session.RunFolder``).

    Each batch is a partition replaced on rewrite (dynamic overwrite), so
    resuming after a stop adds no duplicates; only partitions of this run's
    own table are replaced. Returns the (key, batch) assignment.
    """
    from panelkit.operators.ordering import with_global_position

    keys = with_global_position(df.select(key).distinct(), [key], name="_rank")
    batches = keys.select(key, F.floor((F.col("_rank") - 1) / batch_size).cast("int").alias("batch"))
    out = df.join(batches, key).filter(F.col("batch") >= start_batch)
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(run.table(name))
    return batches


def write_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Headed CSV or TSV without an index column. ``scan_delimited`` without trimming reads back what was written."""
    df.write.options(**_WHOLE_TEXTS).csv(path, header=True, sep=sep)


def write_csv_decimal_comma(df: DataFrame, path: str) -> None:
    """';'-separated text with ',' as the decimal mark in numeric columns."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    text = df.select(*[F.translate(F.col(c).cast("string"), ".", ",").alias(c) if c in numeric else F.col(c) for c in df.columns])
    write_csv(text, path, sep=";")


def save_run(spark: SparkSession, path: str, predictions: DataFrame, model, params: dict, feature_names: Sequence[str]) -> None:
    """Save predictions (CSV), the fitted MLlib model, parameters and ordered feature names (JSON lines)."""
    predictions.write.csv(f"{path}/predictions", header=True)
    model.write().save(f"{path}/model")
    spark.createDataFrame([(json.dumps(params), json.dumps(list(feature_names)))], "params string, feature_names string").write.json(f"{path}/meta")


def load_run(spark: SparkSession, path: str, model_class):
    """Reload what ``save_run`` wrote: (predictions, model, params, feature names)."""
    meta = spark.read.json(f"{path}/meta").first()
    preds = spark.read.csv(f"{path}/predictions", header=True, inferSchema=True)
    return preds, model_class.load(f"{path}/model"), json.loads(meta["params"]), json.loads(meta["feature_names"])
