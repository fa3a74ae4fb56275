from collections import Counter

import numpy as np

from panelkit.llm.decontaminate import find_items


def bag(words: list[str]) -> Counter:
    return Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4)) if len(words) >= 5 else Counter([tuple(words)])


def brute_force(docs: list[tuple], items: list[tuple]) -> dict:
    """Every window of an item's size against that item."""
    out = {}
    for doc_id, text in docs:
        own = (text or "").lower().split()
        for item_id, item in items:
            want = (item or "").lower().split()
            for at in range(max(1, len(own) - len(want) + 1)) if own and want else ():
                window = own[at : at + len(want)]
                if len(window) < 5 <= len(want):
                    continue
                a, b = bag(window), bag(want)
                alike = (a & b).total() / (a | b).total()
                if alike >= 0.8:
                    out[doc_id, item_id] = max(alike, out.get((doc_id, item_id), 0))
    return out


def test_against_every_window(spark):
    draw = np.random.default_rng(3)
    text = lambda n, of=400: [f"w{k}" for k in draw.integers(0, of, n)]
    items = [text(n) for n in (60, 60, 45, 33, 20, 9, 5, 3)] + [["again", "and"] * 12]
    docs = []
    for k in range(150):
        item = list(items[k % len(items)])
        if k % 3 == 0 and len(item) > 30:
            item[0 if k % 2 else -2] = "changed"
        if k % 7 == 0:
            item = text(20)
        docs.append((k, " ".join(text(int(draw.integers(0, 80))) + item + text(int(draw.integers(0, 80)))).capitalize()))
    docs += [(900, None), (901, ""), (902, " \n"), (903, " ".join(items[0][:-3])), (904, " ".join(items[4] * 200)), (0, docs[0][1])]
    listed = [(k, " ".join(x)) for k, x in enumerate(items)] + [(50, None), (51, ""), (52, " ".join(items[1]))]
    table = spark.createDataFrame([(d, t, "x") for d, t in docs], "doc_id long, text string, item_id string")
    rows = find_items(table, spark.createDataFrame(listed, "item_id long, text string")).collect()
    found = {(r["doc_id"], r["item_id"]): round(r["similarity"], 9) for r in rows}
    assert found == {k: round(v, 9) for k, v in brute_force(docs, listed).items()}
    assert len(found) > 100 and any(v < 0.95 for v in found.values())


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([], f"{c} long, text string") for c in ("doc_id", "item_id"))
    assert find_items(docs, items).count() == 0
    assert find_items(spark.createDataFrame([(1, "a b c d e f")], docs.schema), items).count() == 0
