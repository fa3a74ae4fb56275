"""Toxicity scores from a weighted lexicon matched by an Aho-Corasick automaton.

Texts are folded first: case, look-alike letters and digits written for letters.
A term fits at the start of a word, so one entry covers its endings. Phrases
listed as exceptions hide the terms they cover. The weight of the terms found,
by itself and for the length of the text, becomes a probability through a logistic
curve fitted on labelled rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Cyrillic and Greek letters that look like Latin ones, then digits and signs written for letters.
LOOKALIKES = str.maketrans("абвгеікмнорстухѕјԁαεικνορτυχ013457@$!", "abbreikmhopctyxsjdaeiknoptuxoieastasi")
#: Harmless phrases that contain words of abuse.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "clownfish", "white trash bag", "pond scum", "soap scum")

#: Rows of each label that the lexicon and the curve are fitted on at most, about.
TRAINING_DOCUMENTS = 6_000
#: Shortest and longest word start that can become a term. Shorter words become terms as whole words, with a blank behind.
STEM = (4, 10)
#: The lower bound of a term's log-odds (one-sided, 95 %) has to reach this.
LEAST_LOG_ODDS = 1.5

_WORD = re.compile(r"[^\W_]+")


def fold(text: str) -> tuple[str, str]:
    """The text in lower case, and the same with look-alikes folded; both have equal length."""
    low = text.lower()
    return low, low.translate(LOOKALIKES)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of folded word starts, and the curve: bias, log weight, log weight per 1,000 letters."""

    terms: dict[str, float]
    curve: tuple[float, float, float] = (-2.0, 1.0, 1.0)
    exceptions: tuple[str, ...] = EXCEPTIONS

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.terms.items():
            found.add_word(term.rstrip(), (len(term.rstrip()), weight, term.endswith(" ")))
        for phrase in self.exceptions:
            found.add_word(fold(phrase)[1], (len(phrase), None, True))
        found.make_automaton()
        return found


def weigh(text: str, automaton: ahocorasick.Automaton) -> float:
    """Summed weight of the terms found; of terms that start at the same place the heaviest counts."""
    if not len(automaton):
        return 0.0
    low, folded = fold(text)
    best: dict[int, float] = {}
    hidden: list[tuple[int, int]] = []
    for end, (length, weight, whole) in automaton.iter(folded):
        start = end - length + 1
        if (start and low[start - 1].isalnum()) or (whole and end + 1 < len(low) and low[end + 1].isalnum()):
            continue
        if weight is None:
            hidden.append((start, end))
        else:
            best[start] = max(weight, best.get(start, 0.0))
    hidden.sort()
    total, k, reach = 0.0, 0, -1
    for at in sorted(best):
        while k < len(hidden) and hidden[k][0] <= at:
            k, reach = k + 1, max(reach, hidden[k][1])
        total += best[at] if at > reach else 0.0
    return total


def _features(weight: np.ndarray, length: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(weight)), np.log1p(weight), np.log1p(1000 * weight / np.maximum(length, 1))])


def _probability(weight: np.ndarray, length: np.ndarray, curve: tuple[float, float, float]) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(_features(weight, length) @ np.array(curve), -30, 30)))


def _fit_curve(weight: np.ndarray, length: np.ndarray, label: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton steps, with a small ridge that keeps separable data finite."""
    x, beta = _features(weight, length), np.zeros(3)
    ridge = np.diag([1e-3, 0.05, 0.05])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (label - p) - ridge @ beta)
        beta = beta + np.clip(step, -4, 4)
        if np.abs(step).max() < 1e-6:
            break
    return tuple(float(b) for b in beta)


def fit(labelled: DataFrame, text: str = "text", label: str = "toxic", max_documents: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn the lexicon from three quarters of a bounded sample and the curve from the rest.

    Rows with a null text or label are left out. With one label only, or no row at
    all, the lexicon is empty and every text gets the same low score. The sample is drawn by
    a hash of the text and, if there is one, the doc_id, so that copies are drawn apart.
    """
    key = [F.col(c) for c in ("doc_id",) if c in labelled.columns] + [F.col(text)]
    rows = labelled.select(F.xxhash64(*key).alias("key"), F.col(text).alias("text"), F.col(label).cast("int").alias("label")).where("text is not null and label in (0, 1)")
    sizes = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return ToxicityModel({})
    draw = F.pmod("key", F.lit(1 << 20))
    limit = F.when(F.col("label") == 1, int((1 << 20) * min(1, max_documents / sizes[1])) + 1).otherwise(int((1 << 20) * min(1, max_documents / sizes[0])) + 1)
    sample = rows.where(draw < limit).withColumn("fold", F.pmod(F.xxhash64("key"), F.lit(4)))

    def starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for value, kind in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = set(_WORD.findall(fold(value)[1]))
                seen[kind].update({w[:k] for w in words for k in range(STEM[0], min(len(w), STEM[1]) + 1)} | {f"{w} " for w in words if len(w) < STEM[0]})
                seen[kind][""] += 1
        terms = list(seen[0].keys() | seen[1].keys())
        for at in range(0, len(terms), 50_000):
            part = terms[at : at + 50_000]
            yield pa.RecordBatch.from_pydict({"term": pa.array(part, pa.string()), "clean": pa.array([seen[0][t] for t in part], pa.int64()), "toxic": pa.array([seen[1][t] for t in part], pa.int64())})

    counts = sample.where("fold <> 0").select("text", "label").mapInArrow(starts, "term string, clean long, toxic long").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    n = sample.where("fold <> 0").agg(F.sum(1 - F.col("label")).alias("clean"), F.sum("label").alias("toxic")).first()
    a, b = F.col("toxic") + 0.5, F.col("clean") + 0.5
    odds = F.log(a / ((n["toxic"] or 0) + 1)) - F.log(b / ((n["clean"] or 0) + 1))
    found = (counts.where("term <> ''").withColumn("weight", odds).where(F.col("weight") - 1.64 * F.sqrt(1 / a + 1 / b) >= LEAST_LOG_ODDS)
             .select("term", "weight").collect())
    terms: dict[str, float] = {}
    for term, weight in sorted(((r["term"], r["weight"]) for r in found), key=lambda x: (len(x[0]), x[0])):
        if not any(term[:k] in terms for k in range(STEM[0], len(term))):
            terms[term] = weight
    model = ToxicityModel(terms)
    held = weights(sample.where("fold = 0").select("text", "label"), model).select("label", "weight", "letters").toArrow()
    label_, weight, letters = (held.column(c).to_numpy().astype(float) for c in ("label", "weight", "letters"))
    if len(set(label_)) < 2:
        return model
    return ToxicityModel(terms, _fit_curve(weight, letters, label_))


def weights(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``weight`` (terms found), ``letters`` (length) and ``score`` (probability).

    Every text is read whole. A null text counts as an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in (text, "weight", "letters", "score")], F.col(text).alias("__text"))
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept.schema if f.name != "__text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        automaton = known.automaton()
        for batch in batches:
            texts = [t or "" for t in batch.column(batch.num_columns - 1).to_pylist()]
            found = np.array([weigh(t, automaton) for t in texts], dtype=float)
            size = np.array([len(t) for t in texts], dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(found), pa.array(size), pa.array(_probability(found, size, known.curve))],
                names=[*batch.schema.names[:-1], "weight", "letters", "score"])

    return kept.mapInArrow(score, f"{schema}weight double, letters long, score double")
