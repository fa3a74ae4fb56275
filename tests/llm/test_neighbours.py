import numpy as np

from panelkit.llm.neighbours import nearest_vectors


def brute_force(rows: list[tuple], query: int, k: int) -> list[int]:
    """Ids by falling inner product, then by id."""
    by_id = {i: np.array(v, dtype=float) for i, v in rows}
    own = by_id.pop(query)
    return sorted(by_id, key=lambda i: (-float(by_id[i] @ own), i))[:k]


def test_recall_and_scores(spark):
    draw = np.random.default_rng(4)
    centres = draw.standard_normal((12, 16))
    matrix = (centres[draw.integers(0, 12, 3000)] + draw.standard_normal((3000, 16)) * 0.6).astype(np.float32)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    matrix[1000:2000] = matrix[1000]  # a third of all rows are one vector
    rows = [(k, v.tolist()) for k, v in enumerate(matrix)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_vectors(table, table.where("vec_id % 50 = 0"), k=10).collect()
    hits = []
    for query in range(0, 3000, 50):
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        assert [r for r, _, _ in own] == list(range(1, 11))
        assert all(abs(s - float(matrix[i].astype(float) @ matrix[query].astype(float))) < 1e-12 for _, i, s in own)
        want = brute_force(rows, query, 10)
        if 1000 <= query < 2000:
            assert [i for _, i, _ in own] == want
        hits.append(len({i for _, i, _ in own} & set(want)) / 10)
    assert np.mean(hits) >= 0.9


def test_few_and_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(20, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.5, -1.0]), (2, [0.5, -1.0]), (3, [1.0, 0.0]), (4, None), (5, [0.0, 0.0]), (6, [nan, 1.0]),
            (7, [1.0, None]), (8, [-inf, 1.0]), (9, [3.0]), (40, []), (None, [1.0, 1.0]), (0, None)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, score string")
    found = nearest_vectors(table, table.where("vec_id % 20 = 0")).collect()
    assert sorted((r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in found) == [(20, 1, 3, 1.0), (20, 2, 1, 0.5), (20, 3, 2, 0.5)]
    assert nearest_vectors(table.where("vec_id = 20"), table).count() == 0
    assert nearest_vectors(table.limit(0), table).count() == 0


def test_large_components_and_one_longer_vector(spark):
    draw = np.random.default_rng(9)
    rows = [(k, (200_000 * draw.standard_normal(8)).tolist()) for k in range(300)] + [(999, [1.0] * 20)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors(table, table.where("vec_id % 20 = 0")).collect()
    for query in range(0, 300, 20):
        own = [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == query]
        assert len(set(own) & set(brute_force(rows[:300], query, 20))) >= 18
