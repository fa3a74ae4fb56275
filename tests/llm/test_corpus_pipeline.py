import numpy as np

import corpus_pipeline


def test_every_stage_takes_effect(spark, tmp_path):
    draw = np.random.default_rng(8)
    text = lambda n: " ".join("".join(chr(97 + c) for c in draw.integers(0, 26, 6)) for _ in range(n))
    plain = [text(60) for _ in range(60)]
    rude = [f"{text(20)} you grobvik {text(20)} grobviks" for _ in range(40)]  # made up: the one word of abuse here
    item, shared = text(25), text(30)
    docs = list(enumerate(plain + rude)) + [
        (200, plain[3]), (201, plain[4] + " more"), (202, f"{text(40)} {item} {text(40)}"), (203, f"{text(40)} {shared} {text(40)}"),
        (204, f"{text(50)} {shared} {text(9)}"), (205, ""), (206, None), (5, plain[5]),
        (None, lone := text(30)), (None, other := text(30)), (None, plain[6]), (7, clash := text(30)), (205, "")]
    rows = [(i, t, "en", "web", len(t or ""), "spare") for i, t in docs]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, extra string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(k, k % 2, int(60 <= k)) for k in range(100)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    left = {r["doc_id"]: r for r in rows if r["text"] not in (lone, other, clash)}
    assert sorted(left) == [*range(60), 203, 204, 205, 206]
    assert sorted((r["doc_id"] or -1, r["text"]) for r in rows if r["text"] in (lone, other, clash)) == sorted([(-1, lone), (-1, other), (7, clash)])
    assert len(rows) == len(left) + 4  # those three, and the second empty text
    assert shared in left[203]["text"] and shared not in left[204]["text"]
    assert left[7]["text"] == plain[7] and left[7]["copies"] >= 1


def test_empty_tables_give_an_empty_corpus(spark, tmp_path):
    tables = {"documents": "doc_id long, text string, lang string, source string, n_chars int", "labels": "doc_id long, quality int, toxic int", "benchmark": "item_id long, text string"}
    for name, columns in tables.items():
        spark.createDataFrame([], columns).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
