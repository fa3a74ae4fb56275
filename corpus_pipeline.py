"""Cleans a corpus for language-model training, stage by stage.

Each stage takes (spark, docs, data_dir), where ``docs`` is all that the stage before
has kept, and returns a table. ``run`` writes every result as Parquet in the
cluster's shared folder and reads it again for the next stage.

Ids can be missing or clash, for example where sources were merged. So the first
stage gives each row a ``row_id`` of its own, by which later stages tell rows apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm import decontaminate, jaccard, jobs, mixing, repeats, toxicity
from panelkit.session import RunFolder

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
KEYED = ("row_id", *COLUMNS)


def _by_row(docs: DataFrame) -> DataFrame:
    """(doc_id, text) with the rows' own ids, for operators that tell documents by their doc_id."""
    return docs.select(F.col("row_id").alias("doc_id"), "text")


def _with_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """``docs`` with the texts of ``changed`` and their lengths."""
    new = changed.select(F.col("doc_id").alias("row_id"), F.col("text").alias("new"))
    return docs.join(new, "row_id").withColumn("text", F.col("new")).withColumn("n_chars", F.length("new").cast(docs.schema["n_chars"].dataType)).select(*KEYED)


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is 0.5 or more, and give each other row its ``row_id``."""
    model = toxicity.fit(jobs.labelled(docs, jobs.read(spark, data_dir, "labels"), "toxic", toxicity.TRAINING_DOCUMENTS))
    return toxicity.weights(docs.withColumn("full", F.col("text")), model).where("score < 0.5").withColumn("text", F.col("full")).select(F.monotonically_increasing_id().alias("row_id"), *COLUMNS)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest doc_id.

    The rows that stay are numbered anew in the order of their doc_ids, those without
    one last, so that later stages know which documents are earlier.
    """
    groups = jaccard.near_duplicates(_by_row(docs)).select(F.col("doc_id").alias("row_id"), "component_id")
    place = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row_id")
    first = docs.select("row_id", "doc_id").join(groups, "row_id").groupBy("component_id").agg(F.min(place).alias("first")).select("first.*")
    order = ["none", "doc_id", "row_id"]
    numbered = first.repartitionByRange(*order).sortWithinPartitions(*order).select("row_id", F.monotonically_increasing_id().alias("place"))
    return docs.join(numbered, "row_id").withColumn("row_id", F.col("place")).select(*KEYED)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that earlier documents have too; a document of which nothing is left goes."""
    left = repeats.repeated_spans(_by_row(docs), keep_text=True)
    return _with_text(docs, left.where("n_removed = 0 or trim(text) <> ''"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = decontaminate.find_items(_by_row(docs), jobs.read(spark, data_dir, "benchmark"))
    return docs.join(found.select(F.col("doc_id").alias("row_id")).distinct(), "row_id", "left_anti").select(*KEYED)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Say how often training should see each document; none goes."""
    return mixing.mix_domains(docs.select(*COLUMNS), jobs.quality_labels(spark, data_dir), jobs.QUALITY_WEIGHTS, least=1.0)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("benchmark decontamination", without_benchmarks),
    ("mixing", mixed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = RunFolder(spark, "corpus")
    docs = jobs.read(spark, data_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(folder.table(f"stage-{k}"))
        docs = spark.read.parquet(folder.table(f"stage-{k}"))
    return docs
