import hashlib

import numpy as np
import pytest

from panelkit.llm import chat, language, urls


def test_site_rules(spark):
    cases = [("https://a.Example.org/es/x?q", "block"), ("http://example.org/en/12", "block"), ("http://example.org/en/2", "allow"), ("http://x.com/de/1", "block"),
             ("http://x.com/fr/1", "allow"), ("http://xcom/de/", "allow"), ("no address", "allow"), (None, "allow")]
    pages = spark.createDataFrame([(k, u) for k, (u, _) in enumerate(cases)], "page_id int, url string")
    rows = urls.filter_urls(pages, urls.SITE_RULES).orderBy("page_id").collect()
    assert [r["verdict"] for r in rows] == [v for _, v in cases]
    assert (rows[0]["host"], rows[0]["path"], rows[0]["rule"]) == ("a.example.org", "/es/x", "example.org/es/")


def test_languages(spark):
    known = spark.createDataFrame([("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "de"), ("x", None)] * 5, "text string, lang string")
    docs = spark.createDataFrame([(1, "the dog"), (2, "und der Hund"), (3, None), (4, "12 !"), (5, "")], "doc_id int, text string")
    rows = language.predict(docs, language.fit(known)).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in rows} == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und"}


def test_rare_languages_and_common_texts(spark):
    rows = [(k, "the cat and the dog", "en") for k in range(3000)] + [(k, f"der Hund und die Katze {k}", "de") for k in range(50)]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"), max_documents=50)
    assert model.languages == ("de", "en") and np.exp(model.log_prior) == pytest.approx([50 / 3050, 3000 / 3050])
    docs = spark.createDataFrame([(1, "die Katze und der Hund"), (2, "the dog")], "doc_id int, text string")
    assert {r["doc_id"]: r["lang_pred"] for r in language.predict(docs, model).collect()} == {1: "de", 2: "en"}


def test_formatted_turns_come_back(spark):
    texts = ["## a </turn>\n", r"\\# b \n", "", "### assistant: c" * 60, "</turn>"]  # made up: control strings inside texts
    turns = [(1, k, "assistant" if k % 2 else "user", texts[k % 5]) for k in range(40)]
    rows = chat.read_windows(chat.format_conversations(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string"), budget=300, history=60)).orderBy("block", "window").collect()
    assert [(t["role"], t["text"]) for r in rows for t in r["turns"]] == [t[2:] for t in turns]
    assert "".join(r["loss_text"] for r in rows) == "".join(t[3] for t in turns if t[2] == "assistant") and len(rows) > 3


@pytest.mark.parametrize("start", [0, 255, 300, 5000])
def test_system_turn_opens_every_window(spark, start):
    # made up: a system turn, whatever its number, and turns that fill several blocks
    turns = [(1, start, "system", "be brief")] + [(1, start + k, "assistant" if k % 2 else "user", f"turn {k} " * 5) for k in range(1, 400)]
    windows = chat.format_conversations(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string"), budget=300, history=100).orderBy("block", "window").collect()
    assert len(windows) > 10
    assert all(w["text"].startswith("### system: be brief</turn>\n") and w["text"].count("### system") == 1 for w in windows)


def test_conversation_digests_match_their_turns(spark):
    # made up: null and empty texts, repeated rows, gaps in the numbering and a column that isn't used
    turns = [(c, t, r, x, "b") for c in (1, 2, None) for t, r, x in
             [(0, "system", "s"), (1, "user", None), (1, "user", None), (2, "assistant", ""), (600, "assistant", "é🙂 ## </turn> \\"), (601, None, "x"), (602, "assistant", "y" * 3000)]]
    schema = "conv_id int, turn int, role string, text string, block string"
    got = {r["conv_id"]: r for r in chat.digest_conversations(chat.format_conversations(spark.createDataFrame(turns, schema))).collect()}
    said = "".join(f"{r or ''}\n{x or ''}\n" for c, t, r, x, _ in turns if c == 1)
    loss = "".join(x or "" for c, t, r, x, _ in turns if c == 1 and r == "assistant")
    assert set(got) == {1, 2, None}
    for row in got.values():
        assert (row["n_turns"], row["turns_sha256"]) == (7, hashlib.sha256(said.encode()).hexdigest())
        assert (row["loss_chars"], row["loss_sha256"]) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert chat.digest_conversations(chat.format_conversations(spark.createDataFrame([], schema))).count() == 0


def test_long_texts_have_the_same_ngrams_in_parts(monkeypatch):
    texts = ["the cat, and the dog", "x", "der Hund und die Katze " * 3]

    def ngrams(size):
        monkeypatch.setattr(language, "SLICE", size)
        found = {}
        for i, text in enumerate(texts):
            for _, bounds, joined in language._slices([text]):
                points = language._code_points(joined)
                for order in language.ORDERS:
                    for start, end in zip(bounds[::2], bounds[1::2], strict=True):
                        found.setdefault((i, order), []).extend(language._buckets(points, order)[start:end].tolist())
        return found

    assert ngrams(7) == ngrams(1000) and len(ngrams(7)[0, 1]) == len(texts[0])


def test_scores_follow_bayes_whatever_the_columns(spark, monkeypatch):
    known = spark.createDataFrame([("ab ba", "x"), ("cd dc", "y"), ("cd", "y")], "text string, lang string")
    model = language.fit(known)
    text = "ab cd dc " * 30
    log = model.log_prior.copy()
    points = language._code_points(text + "  ")
    for order in language.ORDERS:
        for bucket in language._buckets(points, order)[: len(text)]:
            log += model.log_prob[bucket].astype(float) / len(language.ORDERS)
    docs = spark.createDataFrame([(text, "old", 7), (text, "old", 7)], "text string, lang_pred string, score int")
    for size in (1000, 10):
        monkeypatch.setattr(language, "SLICE", size)
        rows = [tuple(r) for r in language.predict(docs, model).collect()]
        want = 1 / np.exp(log - log.max()).sum()
        assert rows == [(model.languages[log.argmax()], pytest.approx(want, rel=1e-5))] * 2
    assert language.predict(docs.limit(0), model).collect() == []
