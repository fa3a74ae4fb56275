"""Packing: the same tokens as the tokenizer's own library, nothing lost, no sequence too many."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from panelkit.llm import packing
from panelkit.session import RunFolder

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, piece string, ids int"


def optimum(lengths, size):
    """Fewest bins, by trying every bin for every piece."""
    best = len(lengths)

    def put(k, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if k == len(lengths):
            best = len(bins)
            return
        for i in range(len(bins)):
            if bins[i] + lengths[k] <= size:
                put(k + 1, [*bins[:i], bins[i] + lengths[k], *bins[i + 1 :]])
        put(k + 1, [*bins, lengths[k]])

    put(0, [])
    return best


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 12), min_size=1, max_size=7), st.sampled_from([12, 13]))
def test_bounds_hold(lengths, size):
    lengths = np.array(lengths)
    bins, offsets = packing.best_fit_decreasing(lengths, size)
    filled = np.bincount(bins, lengths)
    assert filled.max() <= size
    for b in range(len(filled)):
        inside = sorted(zip(offsets[bins == b], lengths[bins == b], strict=True))
        assert [int(o) for o, _ in inside] == np.cumsum([0, *[n for _, n in inside]])[:-1].tolist()
    assert packing.least_bins(lengths, size) <= optimum(lengths.tolist(), size) <= len(filled)


def test_bound_sees_pieces_that_cannot_share():
    assert packing.least_bins(np.full(10, 6), 10) == 10
    assert packing.least_bins(np.full(9, 5), 14) == 5


@pytest.fixture(scope="module")
def texts():
    # made up for the test: control strings, odd spaces and a text that has to be sliced
    long = " ".join(f"Wörter{k} don't 12{k}, end." for k in range(30_000))
    return ["", None, "a", "<|endoftext|> and <|endoftext|>", "  two  spaces \n\n and\ttabs ", "é \U0001f600 　x", long, "short text", "short text"]


def test_tokens_and_places(spark, texts):
    rows = [(k if k != 7 else None, t, "clash", 1) for k, t in enumerate(texts)]
    packed = packing.pack_documents(spark.createDataFrame(rows, SCHEMA), VOCABULARY, size=64).toPandas()
    own = Tokenizer.from_file(VOCABULARY)
    for k, text in enumerate(texts):
        mine = packed[packed.doc_id.isna() if k == 7 else packed.doc_id == k].sort_values("piece")
        ids = np.concatenate([np.frombuffer(b, "<u4") for b in mine.ids])
        assert ids.tolist() == [*own.encode(text or "", add_special_tokens=False).ids, 2]
        assert mine.start.tolist() == np.cumsum([0, *mine.length])[:-1].tolist()
        assert (mine.length.iloc[1:] == 64).all()
    placed = packed.sort_values(["sequence_id", "offset"])
    for _, s in placed.groupby("sequence_id"):
        assert s.offset.tolist() == np.cumsum([0, *s.length])[:-1].tolist()
        assert s.length.sum() <= 64


def test_groups_exchange_pieces(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP", 500)
    lengths = np.random.default_rng(1).integers(1, 700, 6000)
    pieces = spark.createDataFrame([(k, int(n)) for k, n in enumerate(lengths)], "piece_id long, length long")
    packed = packing.pack_pieces(pieces, 1000, RunFolder(spark, "packing-test")).join(pieces, "piece_id").toPandas()
    assert sorted(packed.piece_id) == list(range(6000))
    assert packed.groupby("sequence_id").length.sum().max() <= 1000
    assert packed.sequence_id.nunique() <= 1.002 * packing.least_bins(lengths, 1000) + 1


def test_sequences_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "one two three"), (2, "four")], "doc_id long, text string")
    whole = packing.sequences(packing.pack_documents(docs, VOCABULARY)).collect()
    assert len(whole) == 1 and len(whole[0].starts) == 2 and np.frombuffer(whole[0].ids, "<u4").tolist().count(2) == 2
    assert packing.pack_documents(docs.limit(0), VOCABULARY).count() == 0
