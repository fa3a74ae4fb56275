"""Toxicity: weights against a plain search, learning on built texts, and odd rows."""

from __future__ import annotations

import random
import re
import time

from panelkit.llm import toxicity


def by_search(text, terms, exceptions):
    """Every place where a word starts: the heaviest term there, unless an exception covers it."""
    low, folded = toxicity.fold(text)
    starts = [i for i in range(len(low)) if low[i].isalnum() and not (i and low[i - 1].isalnum())]
    ends = lambda i: i == len(low) or not low[i].isalnum()
    hidden = [(i, i + len(p)) for i in starts for p in exceptions if folded.startswith(toxicity.fold(p)[1], i) and ends(i + len(p))]
    total = 0.0
    for i in starts:
        found = [w for t, w in terms.items() if folded.startswith(t.rstrip(), i) and (not t.endswith(" ") or ends(i + len(t) - 1))]
        if found and not any(a <= i < b for a, b in hidden):
            total += max(found)
    return total


def test_weights_equal_a_plain_search():
    terms = {"trash": 2.0, "grob": 1.5, "grobvik": 3.0, "oaf ": 1.0}  # made-up terms of abuse
    automaton = toxicity.ToxicityModel(terms).automaton()
    draw = random.Random(2)
    words = ["trash", "trash can", "TR4SH", "grobvikking", "grobs", "gr0bvik", "oaf", "oafish", "0af!", "can", "white trash bag", "x", "trаsh"]
    for _ in range(400):
        text = draw.choice([" ", ", ", "-", ""]).join(draw.choices(words, k=draw.randint(0, 9)))
        assert abs(toxicity.weigh(text, automaton) - by_search(text, terms, toxicity.EXCEPTIONS)) < 1e-9, text


def test_time_grows_with_the_text_and_not_its_square():
    automaton = toxicity.ToxicityModel({"trash": 2.0}).automaton()
    begin = time.process_time()
    assert toxicity.weigh("trash can trash " * 60_000, automaton) == 120_000
    assert time.process_time() - begin < 20


def test_learned_terms_and_odd_rows(spark):
    draw = random.Random(1)
    text = lambda: " ".join("".join(draw.choices("abcdefghij", k=5)) for _ in range(20))
    # made up: one long and one short word of abuse; a third of the toxic rows are copies of one text
    rows = [(k, f"{text()} {'grobvik' if k % 2 else 'zuk'} {text()}" if k % 3 else "you zuk, you grobvik", 1) for k in range(900)]
    rows += [(k, text(), 0) for k in range(1000, 2500)] + [(None, None, 1), (1, "x", None)]
    model = toxicity.fit(spark.createDataFrame(rows, "doc_id long, text string, toxic int"), max_documents=400)
    docs = [(1, "A GR0BVIK, it says"), (2, "zuk"), (3, "zuki and plain words"), (4, None), (5, ""), (6, text() * 3), (6, text() * 3)]
    table = spark.createDataFrame([(*d, "clash", 7.0) for d in docs], "doc_id long, text string, weight string, score double")
    scores = toxicity.weights(table, model).collect()
    assert len(scores) == 7 and all(0 <= r.score <= 1 for r in scores)
    assert {r.doc_id for r in scores if r.score >= 0.5} == {1, 2}
    assert re.sub(r" $", "", next(t for t in model.terms if t.startswith("zuk"))) == "zuk"


def test_without_labels_every_score_is_low(spark):
    none = spark.createDataFrame([], "text string, toxic int")
    docs = spark.createDataFrame([(1, "anything")], "doc_id long, text string")
    assert toxicity.weights(docs, toxicity.fit(none)).first().score < 0.5
    assert toxicity.weights(docs.limit(0), toxicity.fit(none)).count() == 0
