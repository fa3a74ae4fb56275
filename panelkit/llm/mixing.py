"""Document rates that bring the domains of a corpus to target weights.

Documents belong to domains by degrees: a classifier that is fitted on a table of
labels gives each its domain probabilities. A document's rate says how often
training should see it. Of the rates at which the expected tokens of every domain
match the targets, those are fitted that change the corpus least: the squares of
their distances from 1, weighted by tokens, have the smallest sum.

Such a rate is 1 less a slope for each domain the document belongs to, or the lower
bound if that is more. So one number per domain is sought, and no table of rates is
kept. A step (Newton's) reads the corpus once and solves for the documents that are
above the bound; it is shortened where too many others would reach it.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.session import RunFolder

#: Labelled documents that the classifier is fitted on at most, about; drawn by a hash of the text.
TRAINING_DOCUMENTS = 10_000
FEATURES = 1 << 12
PIECE = r"\p{L}{1,3}|\p{N}{1,3}|[^\p{L}\p{N}\s]+"
#: The fit ends when no domain is further from its target than this share of all tokens.
TOLERANCE = 1e-4
#: Weight of the slopes' squares, which keeps them finite if the targets can't be reached.
RIDGE = 1e-10


def fit_domains(labelled: DataFrame, text: str = "text", label: str = "label", max_documents: int = TRAINING_DOCUMENTS) -> PipelineModel:
    """Classifier for ``label`` (0, 1, ...) by the pieces of words and the signs of a text.

    Rows with a null text or label are left out; without any other row it's an error.
    """
    key = [F.col(c) for c in ("doc_id",) if c in labelled.columns] + [F.col(text)]
    rows = labelled.select(F.xxhash64(*key).alias("key"), F.col(text).alias("text"), F.col(label).cast("double").alias("label")).where("text is not null and label is not null")
    share = max_documents / max(rows.count(), 1)
    sample = rows.where(F.pmod("key", F.lit(1 << 20)) < int(min(1.0, share) * (1 << 20)) + 1)
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="pieces", gaps=False, toLowercase=False, pattern=PIECE),
        HashingTF(inputCol="pieces", outputCol="counts", numFeatures=FEATURES),
        Normalizer(inputCol="counts", outputCol="features"),
        LogisticRegression(maxIter=30, regParam=1e-3),
    ]).fit(sample)


def domain_shares(docs: DataFrame, model: PipelineModel, text: str = "text") -> DataFrame:
    """Add ``tokens`` (word pieces and signs) and ``domains`` (a probability for each) to the columns of ``docs``.

    A null text counts as an empty one: no tokens, and the domains of a text without features.
    """
    kept = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("tokens", "domains")]).alias("row"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    return model.transform(kept).select("row.*", F.size("pieces").cast("long").alias("tokens"), vector_to_array("probability").alias("domains"))


def _free_rate(slopes: np.ndarray, weight: np.ndarray) -> Column:
    """The rate before the lower bound applies; slopes are for what a document has beyond ``weight``."""
    return sum(((F.col("domains")[k] - F.lit(float(w))) * F.lit(-float(x)) for k, (x, w) in enumerate(zip(slopes, weight, strict=True))), F.lit(1.0))


def _fit(shares: DataFrame, weight: np.ndarray, total: float | None, least: float) -> tuple[Column, bool]:
    """The rate at which the domains' tokens come nearest to their weights, and whether they match them.

    Without a ``total``, the number of tokens is whatever changes the rates least: no
    domain is to have tokens beyond its weight in all documents together.
    """
    n = len(weight)
    base, target = (weight, np.zeros(n)) if total is None else (np.zeros(n), weight * total)
    held = [F.col("domains")[k] - F.lit(float(w)) for k, w in enumerate(base)]
    size = float(shares.agg(F.sum("tokens")).first()[0])

    def look(slopes: np.ndarray) -> tuple[float, float, np.ndarray, np.ndarray]:
        """What the steps make smaller, all tokens, those beyond the targets, and the Gram matrix above the bound; all per token."""
        free, tokens = F.col("free"), F.col("tokens") / size
        moves = free >= least
        height = F.when(moves, free * free / 2).otherwise(least * free - least * least / 2)
        sums = shares.where("tokens > 0").select("tokens", "domains", _free_rate(slopes, base).alias("free")).agg(
            F.sum(tokens * height), F.sum(tokens * F.greatest(F.lit(least), free)), *[F.sum(tokens * F.greatest(F.lit(least), free) * x) for x in held],
            *[F.sum(F.when(moves, tokens * x * y).otherwise(0.0)) for x in held for y in held]).first()
        sums = np.array(sums, dtype=float)
        return sums[0] + slopes @ target / size + RIDGE / 2 * slopes @ slopes, sums[1], sums[2 : n + 2] - target / size, sums[n + 2 :].reshape(n, n)

    slopes = np.zeros(n)
    height, tokens, off, gram = look(slopes)
    while not (met := np.abs(off).max() <= TOLERANCE * (tokens if total is None else total / size)):
        down = off - RIDGE * slopes
        step = np.linalg.solve(gram + RIDGE * np.eye(n), down)
        gain, length = down @ step, 1.0
        while gain * length > 1e-12 * max(1.0, abs(height)):
            new = look(slopes + length * step)
            if new[0] <= height - 1e-4 * length * gain:
                break
            length /= 4
        else:
            break  # nothing comes nearer
        slopes, (height, tokens, off, gram) = slopes + length * step, new
    return F.greatest(F.lit(float(least)), _free_rate(slopes, base)), bool(met)


def fit_rates(shares: DataFrame, targets: Mapping[int, float], total: float | None = None, least: float = 0.0) -> DataFrame:
    """Add ``rate`` to rows with ``tokens`` and ``domains``.

    ``targets`` gives the weight of each domain (others: 0); weights are scaled to sum
    to 1, and one of them has to be above 0. No rate is below ``least``. ``total`` is the
    number of tokens to reach: by default as many as there are, or if ``least`` rules that
    out, the number at which the targets are met with the least change of rates. If the targets can't be reached, the rates come as near as they can.
    Documents without tokens get a rate of 1, or ``least`` if that is more.
    """
    first = shares.where("tokens > 0").select(F.size("domains").alias("n")).first()
    if first is None:
        return shares.withColumn("rate", F.lit(max(1.0, least)))
    n = first["n"]
    weight = np.array([float(targets.get(k, 0.0)) for k in range(n)])
    weight /= weight.sum()
    sums = shares.agg(F.sum("tokens"), *[F.sum(F.col("tokens") * F.col("domains")[k]) for k in range(n)]).first()
    if total is not None:
        totals = [total]
    elif least <= 0:
        totals = [sums[0]]
    else:  # as many as there are, as many as it takes, or if nothing will do, enough for documents of one domain each
        whole = max(sums[0], *(least * sums[k + 1] / weight[k] for k in np.flatnonzero(weight).tolist()))
        totals = [sums[0]] * (least < 1) + [None, whole]
    for tokens in totals:
        rate, met = _fit(shares, weight, tokens, least)
        if met:
            break
    return shares.withColumn("rate", F.when(F.col("tokens") > 0, rate).otherwise(max(1.0, least)))


def mix_domains(docs: DataFrame, labelled: DataFrame, targets: Mapping[int, float], least: float = 0.0,
                text: str = "text", label: str = "label") -> DataFrame:
    """``docs`` with tokens, domains, rate, and copies: how often a mixed corpus repeats the row.

    Copies are the rate's whole part, and one more for as many rows as its fraction
    says, drawn by a hash of the row's doc_id and text. ``labelled`` and ``targets`` are
    as in :func:`fit_domains` and :func:`fit_rates`; columns named like the new ones are replaced.
    Without a labelled row no domain is known: ``domains`` is empty, and every row has a
    rate of 1, or ``least`` if that is more.
    """
    folder = RunFolder(docs.sparkSession, "mixing")
    columns = [c for c in docs.columns if c not in ("tokens", "domains", "rate", "copies")]
    with_key = docs.select(*[F.col(f"`{c}`") for c in columns], F.xxhash64("doc_id", text).alias("__draw"))
    if labelled.where(F.col(text).isNotNull() & F.col(label).isNotNull()).isEmpty():
        rate = float(max(1.0, least))
        tokens = F.coalesce(F.regexp_count(F.col(text), F.lit(PIECE)), F.lit(0)).cast("long")
        return docs.select(*[F.col(f"`{c}`") for c in columns], tokens.alias("tokens"), F.array().cast("array<double>").alias("domains"), F.lit(rate).alias("rate"), F.ceil(F.lit(rate)).alias("copies"))
    domain_shares(with_key, fit_domains(labelled, text, label), text).write.parquet(folder.table("shares"))
    shares = docs.sparkSession.read.parquet(folder.table("shares"))
    draw = F.pmod(F.col("__draw"), F.lit(1 << 30)) / float(1 << 30)
    return fit_rates(shares, targets, least=least).withColumn("copies", (F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("long"))).drop("__draw")
