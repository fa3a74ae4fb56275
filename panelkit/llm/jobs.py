"""Jobs over the tables of a text corpus: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm import decontaminate, jaccard, language, mixing, neighbours, packing, repeats, toxicity, urls

#: Weights of documents of low (0) and high (1) quality in a training corpus.
QUALITY_WEIGHTS = {0: 0.08, 1: 0.92}


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _remainder(divisor: int) -> F.Column:
    """Folds of documents: CRC-32 of the id's decimal text, by a divisor."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(divisor)), F.lit(-1))


def labelled(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """(doc_id, text, ``label``) of about ``most`` documents of each label at most, drawn by a hash of the doc_id.

    The draw comes before the texts are read, so what is broadcast has a fixed bound
    and no text is shuffled. Twice as many as a fit takes are drawn, as some labels have no text.
    """
    known = labels.select("doc_id", label).where(F.col(label).isNotNull())
    sizes = known.groupBy(label).agg(F.count("*").alias("many"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1 << 20)) * F.col("many") < 2 * most * (1 << 20)
    some = known.join(F.broadcast(sizes), label).where(draw).select("doc_id", label)
    return docs.select("doc_id", "text").join(F.broadcast(some), "doc_id").select("doc_id", "text", label)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by the site rules, else by words of spam hosts."""
    judged = urls.filter_urls(read(spark, data_dir, "pages").select("page_id", "url"), urls.SITE_RULES + urls.SPAM_RULES)
    of_site = F.col("rule").isin([r.name for r in urls.SITE_RULES])
    return judged.select("page_id", "host", "path", F.when(of_site, F.col("rule")).alias("rule"), "verdict", F.when(~of_site, F.col("rule")).alias("spam_words"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; labels of a fifth of the documents are held out of fitting."""
    docs, labels = read(spark, data_dir, "documents").select("doc_id", "text"), read(spark, data_dir, "labels").select("doc_id", "toxic")
    held_out = _remainder(5) == 0
    model = toxicity.fit(labelled(docs.where(~held_out), labels.where(~held_out), "toxic", toxicity.TRAINING_DOCUMENTS))
    scored = toxicity.weights(docs.withColumn("held_out", held_out), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document; a quarter of them is held out of fitting."""
    docs = read(spark, data_dir, "documents")
    held_out = _remainder(4) == 2
    model = language.fit(docs.where(~held_out))
    return language.predict(docs, model, keep=["doc_id", held_out.alias("held_out")])


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that links of 80 % shingle similarity connect."""
    return jaccard.near_duplicates(read(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that earlier documents have too."""
    return repeats.repeated_spans(read(spark, data_dir, "documents"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, and where."""
    return decontaminate.find_items(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """(text, label) of documents whose quality is labelled."""
    return labelled(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"), "quality", mixing.TRAINING_DOCUMENTS).withColumnRenamed("quality", "label")


def quality_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often training should see each document for the weights of high and low quality."""
    mixed = mixing.mix_domains(read(spark, data_dir, "documents").select("doc_id", "text"), quality_labels(spark, data_dir), QUALITY_WEIGHTS)
    return mixed.drop("text")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, among all."""
    vectors = read(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in training sequences of 1,024 tokens."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = packing.pack_documents(read(spark, data_dir, "documents"), vocabulary)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
