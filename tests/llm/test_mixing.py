import numpy as np
import pytest

from panelkit.llm.mixing import fit_rates, mix_domains


def totals(rows: list) -> np.ndarray:
    return np.sum([np.array(r["domains"]) * r["tokens"] * r["rate"] for r in rows], axis=0)


@pytest.mark.parametrize("least", [0.0, 1.0])
def test_expected_tokens_match_targets(spark, least):
    draw = np.random.default_rng(5)
    shares = [(int(n), [float(x) for x in p]) for n, p in zip(draw.integers(0, 500, 400), draw.dirichlet([0.3, 0.2, 0.1], 400), strict=True)]
    table = spark.createDataFrame(shares, "tokens long, domains array<double>")
    rows = fit_rates(table, {0: 2, 1: 3, 2: 5}, least=least).collect()
    got = totals(rows)
    assert min(r["rate"] for r in rows) >= least
    assert np.allclose(got / got.sum(), [0.2, 0.3, 0.5], atol=1e-3)
    if not least:
        assert got.sum() == pytest.approx(sum(n for n, _ in shares), rel=1e-3)


@pytest.mark.parametrize("least", [0.0, 1.0])
def test_unsure_domains_reach_their_targets(spark, least):
    low = np.random.default_rng(7).beta(8.4, 51.6, 2000)
    table = spark.createDataFrame([(100, [float(x), float(1 - x)]) for x in low], "tokens long, domains array<double>")
    got = totals(fit_rates(table, {0: 0.08, 1: 0.92}, least=least).collect())
    assert got / got.sum() == pytest.approx([0.08, 0.92], abs=2e-4)
    if not least:
        assert got.sum() == pytest.approx(200_000, rel=2e-4)


def test_targets_out_of_reach_leave_rates_finite(spark):
    table = spark.createDataFrame([(100, [1.0, 0.0]), (50, [1.0, 0.0]), (0, [0.5, 0.5])], "tokens long, domains array<double>")
    rates = [r["rate"] for r in fit_rates(table, {0: 1, 1: 1}).collect()]
    assert rates[:2] == pytest.approx([0.5, 0.5])


def test_texts_are_mixed_by_learned_domains(spark):
    kind = lambda k: "loud!! NOISE!! " * 6 if k % 4 == 0 else "calm and plain words " * 5
    labelled = spark.createDataFrame([(kind(k) + str(k), int(k % 4 > 0)) for k in range(80)], "text string, label int")
    docs = [(k, kind(k) + str(k), "kept") for k in range(200)] + [(500, None, None), (501, "", "x"), (None, kind(1), "x"), (3, kind(3) + "3", "kept")]
    rows = mix_domains(spark.createDataFrame(docs, "doc_id long, text string, tokens string"), labelled, {0: 0.6, 1: 0.4}).collect()
    assert len(rows) == len(docs)
    got = totals(rows)
    assert got[0] / got.sum() == pytest.approx(0.6, abs=1e-3)
    assert all(abs(r["copies"] - r["rate"]) < 1 for r in rows)
    assert {r["tokens"] for r in rows if not r["text"]} == {0}
    none = spark.createDataFrame([], "doc_id long, text string")
    assert mix_domains(none, labelled, {0: 1}).count() == 0
