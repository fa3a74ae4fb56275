"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per language inside Spark tasks; only the count matrix
(languages x buckets) reaches the driver. It is broadcast as one matrix of
log-probabilities, and tasks score whole texts with NumPy gathers and sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_BITS = 16
ORDERS = (1, 2, 3)
#: Labelled documents of each language used for fitting at most, about.
TRAINING_DOCUMENTS = 20_000
#: Code points scored at a time, so that memory doesn't follow the length of a text.
SLICE = 500_000
UNDETERMINED = "und"

_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)
_is_letter: np.ndarray | None = None


@dataclass(frozen=True)
class LanguageModel:
    """``log_prob`` is (buckets, languages) in float32, ``log_prior`` one value per language."""

    languages: tuple[str, ...]
    log_prior: np.ndarray
    log_prob: np.ndarray


def _code_points(text: str) -> np.ndarray:
    """Code points; everything that isn't a letter becomes a blank."""
    global _is_letter
    if _is_letter is None:
        _is_letter = np.array([chr(c).isalpha() for c in range(0x10000)])
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return np.where(_is_letter[np.minimum(points, 0xFFFF)] | (points > 0xFFFF), points, np.uint32(32))


def _buckets(points: np.ndarray, order: int) -> np.ndarray:
    """Bucket of the n-gram that starts at each position."""
    n = len(points) - order + 1
    h = np.full(max(n, 0), order, dtype=np.uint32)
    for k in range(order if n > 0 else 0):
        h = (h ^ points[k : k + n]) * _MULTIPLIERS[k]
        h ^= h >> np.uint32(15)
    return (h * np.uint32(0x27D4EB2F)) >> np.uint32(32 - BUCKET_BITS)


def _slices(texts: list[str]) -> Iterator[tuple[np.ndarray, list[int], str]]:
    """Texts joined by blanks, about SLICE code points at a time: (owners, bounds, joined text).

    ``bounds`` holds where each part starts and ends. A part is followed by the
    characters that n-grams starting in it reach into, so a long text
    has the same n-grams in parts as in one piece.
    """
    owners, bounds, parts, size = [], [], [], 0
    reach = max(ORDERS) - 1
    for i, text in enumerate(texts):
        for at in range(0, len(text), SLICE):
            part = text[at : at + SLICE + reach] + " " * (reach + 1)
            if size and size + len(part) > SLICE:
                yield np.array(owners), bounds, "".join(parts)
                owners, bounds, parts, size = [], [], [], 0
            owners.append(i)
            bounds += [size, size + min(SLICE, len(text) - at)]
            parts.append(part)
            size += len(part)
    if size:
        yield np.array(owners), bounds, "".join(parts)


def _lower(text: str) -> str:
    """Lower case; the few letters whose lower case is longer stay as they are."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c if len(c.lower()) != 1 else c.lower() for c in text)


def fit(labelled: DataFrame, text: str = "text", language: str = "lang",
        max_documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Fit on at most about ``max_documents`` labelled rows of each language.

    They are drawn by a hash of the text and, if there is one, the doc_id, so that copies
    of a text are drawn apart. How common a language is follows from all rows.

    Rows whose text or language is null are left out. Without any row the model
    knows no language, and every text is undetermined. Repeated rows count as often
    as they appear.
    """
    draw = F.pmod(F.xxhash64(*[c for c in ("doc_id",) if c in labelled.columns], text), F.lit(1 << 20))
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("lang"), draw.alias("draw")).where("text is not null and lang is not null")
    sizes = {r["lang"]: r["many"] for r in rows.groupBy("lang").agg(F.count("*").alias("many")).collect()}
    names = tuple(sorted(sizes))
    if not names:
        return LanguageModel((), np.zeros(0), np.zeros((1 << BUCKET_BITS, 0), dtype=np.float32))
    many = F.broadcast(labelled.sparkSession.createDataFrame(list(sizes.items()), "lang string, many long"))
    sample = rows.join(many, "lang").where(F.col("draw") * F.col("many") < max_documents * (1 << 20)).select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for value, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                into = counts.setdefault(lang, np.zeros(1 << BUCKET_BITS, dtype=np.int64))
                for _, (start, end), joined in _slices([value]):
                    points = _code_points(_lower(joined))
                    for order in ORDERS:
                        into += np.bincount(_buckets(points, order)[start:end], minlength=1 << BUCKET_BITS)
        for lang, into in counts.items():
            used = np.flatnonzero(into)
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(used), pa.string()),
                "bucket": used.astype(np.int32),
                "n": into[used],
            })

    counted = sample.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    place = {name: k for k, name in enumerate(names)}
    column = np.array([place[x] for x in counted.column("lang").to_pylist()], dtype=np.int64)
    bucket, n = counted.column("bucket").to_numpy(), counted.column("n").to_numpy()
    matrix, prior = np.full((1 << BUCKET_BITS, len(names)), 0.5), np.array([sizes[x] for x in names], dtype=float)
    matrix[bucket, column] += n
    return LanguageModel(names, np.log(prior / prior.sum()), np.log(matrix / matrix.sum(axis=0)).astype(np.float32))


def _log_likelihoods(texts: list[str], model: LanguageModel) -> np.ndarray:
    out = np.zeros((len(texts), len(model.languages)))
    for owners, bounds, joined in _slices(texts):
        points = _code_points(_lower(joined))
        for order in ORDERS:
            gathered = model.log_prob[_buckets(points, order)]
            np.add.at(out, owners, np.add.reduceat(gathered, bounds, axis=0, dtype=np.float64)[::2])
    return out


def predict(docs: DataFrame, model: LanguageModel, text: str = "text", keep: list[str | Column] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (posterior of that language) to the ``keep`` columns.

    A text that is null or has no letter gets ``und`` with score 0, as does every
    text when the model knows no language. Of equally likely languages the first
    in alphabetical order wins. Texts are scored whole, whatever their length.
    Columns of the input that are named ``lang_pred`` or ``score`` are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.select(*(keep if keep is not None else [F.col(f"`{c}`") for c in docs.columns if c not in (text, "lang_pred", "score")]),
                       F.when(F.col(text).rlike(r"\p{L}"), F.col(text)).alias("__text"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "__text"), "lang_pred string", "score double"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            texts = batch.column(batch.num_columns - 1).to_pylist()
            answer, sure = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            rows = [i for i, t in enumerate(texts) if t is not None]
            if rows and known.languages:
                log = _log_likelihoods([texts[i] for i in rows], known) / len(ORDERS) + known.log_prior
                weight = np.exp(log - log.max(axis=1, keepdims=True))
                best = weight.argmax(axis=1)
                sure[rows] = 1 / weight.sum(axis=1)
                for i, k in zip(rows, best, strict=True):
                    answer[i] = known.languages[k]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(answer, pa.string()), pa.array(sure)],
                names=[*batch.schema.names[:-1], "lang_pred", "score"])

    return kept.mapInArrow(score, schema)
