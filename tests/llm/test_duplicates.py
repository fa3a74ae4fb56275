"""Near duplicates and repeated passages against brute force on small built texts."""

import hashlib

import numpy as np

from panelkit.llm.jaccard import near_duplicates
from panelkit.llm.repeats import repeated_spans


def documents() -> list[tuple]:
    draw = np.random.default_rng(6)
    text = lambda n: [f"wö{k}" for k in draw.integers(0, 500, n)]
    base, shared, docs = [text(60) for _ in range(6)], " ".join(text(15)), []
    for k in range(90):
        words = list(base[k % 6]) if k % 3 else text(40)
        for at in draw.integers(0, len(words), k % 4):
            words[at] = "changed"
        docs.append((k, " ".join(words) + (f" {shared} " if k % 5 == 0 else "")))
    return docs + [(100, None), (101, ""), (102, "one two"), (103, "ONE  two"), (104, "x" * 300), (105, " \n")]


def test_components(spark):
    docs, sets = documents(), {}
    for i, t in docs:
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    of = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and of[a] != of[b]:
                low, high = sorted((of[a], of[b]))
                of = {i: low if c == high else c for i, c in of.items()}
    rows = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {i: (len(sets[i]), of[i]) for i in sets}
    assert len(set(of.values())) < len(of) - 10


def test_removed_bytes(spark):
    docs, first, want = documents(), {}, {}
    for i, t in docs:
        b = (t or "").encode()
        gone = bytearray(len(b))
        for k in range(len(b) - 49):
            if first.setdefault(b[k : k + 50], i) < i:
                gone[k : k + 50] = b"\1" * 50
        spans = sum(1 for k, x in enumerate(gone) if x and (not k or not gone[k - 1]))
        want[i] = (len(b), sum(gone), spans, hashlib.sha256(bytes(c for c, x in zip(b, gone, strict=True) if not x)).hexdigest())
    rows = repeated_spans(spark.createDataFrame(docs[::-1], "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in rows} == want
    assert sum(w[1] for w in want.values()) > 1000
