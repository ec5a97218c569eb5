"""Worked cases for the fund scores, on small rows built here (odd rows included)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from fundrisk.plans import scores
from fundrisk.sources.filings import type_filing_rows

D = "2025-01-31"
MEMBER_I = "inf_mensal_fidc_tab_I_202501.csv"


def _typed(spark, columns, rows):
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    return type_filing_rows(raw)


def test_cash_protection_edges(spark):
    cols = ["CNPJ_FUNDO_CLASSE", "DENOM_SOCIAL", "DT_COMPTC", "TAB_I_VL_ATIVO", "TAB_I1_VL_DISP", "source_member"]
    rows = [("f1", "A", D, a, c, MEMBER_I) for c, a in [("25", "100"), ("150", "100"), ("x", "100"), ("5", "0"), ("5", "-10"), ("-5", "-10")]]
    out = scores.cash_protection(_typed(spark, cols, rows)).collect()
    assert [r.cash_ratio for r in out] == [0.25, 1.0, 0.0, None, 0.0, 0.5]
    assert out[3].total_assets is None and out[2].cash == Decimal("0.0000")


def test_short_term_liquidity_edges(spark):
    cols = ["CNPJ_FUNDO_CLASSE", "DENOM_SOCIAL", "DT_COMPTC"] + scores.LIQUIDITY_ALL + ["source_member"]
    rows = [
        ("f", "A", D, "10", "10", "10", "10", "20", "20", "20", "m"),
        ("f", "A", D, "0", "0", "0", "0", "0", "0", "0", "m"),
        ("f", "A", D, "-5", "0", "0", "0", "0", "0", "", "m"),
    ]
    out = scores.short_term_liquidity(_typed(spark, cols, rows)).collect()
    assert [r.liquidity_ratio for r in out] == [0.4, None, None]
    assert out[2].total_value == Decimal("-5.0000")


def test_long_term_exposure_uses_reported_total(spark):
    cols = ["CNPJ_FUNDO_CLASSE", "DENOM_SOCIAL", "DT_COMPTC", "TAB_V_A_VL_DIRCRED_PRAZO"] + scores.MATURITY_LONG + ["source_member"]
    rows = [("f", "A", D, t, "10", "20", "30", "40", "m") for t in ["200", "50", "0"]]
    assert [r.long_term_ratio for r in scores.long_term_exposure(_typed(spark, cols, rows)).collect()] == [0.5, 1.0, None]


@pytest.mark.parametrize(
    "expected,actual,score,band",
    [(0.0, 5.0, 100.0, "Muito aderente"), (0.0, 8.0, 80.0, "Muito aderente"), (0.0, 11.0, 60.0, "Aderente"),
     (0.0, 14.0, 40.0, "Atenção"), (0.0, 20.0, 0.0, "Fora do esperado"), (8.1, 16.1, 80.0, "Muito aderente"),
     (20.0, 0.0, 0.0, "Fora do esperado")],
)
def test_performance_adherence_bands(spark, expected, actual, score, band):
    cols = ["CNPJ_FUNDO_CLASSE", "DENOM_SOCIAL", "DT_COMPTC", "TAB_X_PR_DESEMP_ESPERADO", "TAB_X_PR_DESEMP_REAL", "source_member"]
    r = scores.performance_adherence(_typed(spark, cols, [("f", "A", D, str(expected), str(actual), "m")])).first()
    assert r.score == pytest.approx(score) and r.band == band


def test_performance_adherence_missing_values_score_full_after_fill(spark):
    cols = ["CNPJ_FUNDO_CLASSE", "DENOM_SOCIAL", "DT_COMPTC", "TAB_X_PR_DESEMP_ESPERADO", "TAB_X_PR_DESEMP_REAL", "source_member"]
    r = scores.performance_adherence(_typed(spark, cols, [("f", "A", D, None, "n/a", "m")])).first()
    assert (r.score, r.band) == (100.0, "Muito aderente")


def _sector_row(values, fund="f", name="A"):
    from fundrisk.plans.reference_sql import FILING_COLUMNS

    cols = FILING_COLUMNS["II"][1] + ["source_member"]
    leaves = [c for c in cols if c.startswith("TAB_II_")]
    row = {c: None for c in cols}
    row.update(CNPJ_FUNDO_CLASSE=fund, DENOM_SOCIAL=name, DT_COMPTC=D, source_member="m")
    row["TAB_II_C_VL_COMERC"] = "70"
    for c, v in zip([c for c in leaves if c not in ("TAB_II_VL_CARTEIRA", "TAB_II_C_VL_COMERC")], values):
        row[c] = v
    return cols, tuple(row[c] for c in cols)


def test_sector_concentration_worked_case(spark):
    cols, row = _sector_row(["40", "30", "20", "10", "0", "-5"])
    r = scores.sector_concentration(_typed(spark, cols, [row])).first()
    assert r.hhi == pytest.approx(0.30) and r.score == pytest.approx(7.0)
    assert r.top1_share == pytest.approx(0.4) and r.top3_share == pytest.approx(0.9)
    assert r.band == "Média Diversificação" and r.top1_pct == pytest.approx(40.0)


def test_sector_concentration_equal_shares_and_no_entries(spark):
    two = _sector_row(["5", "5"], fund="two")
    five = _sector_row(["3"] * 5, fund="five")
    none = _sector_row(["0", "-1"], fund="none")
    nameless = _sector_row(["1"], fund="nameless", name=None)
    out = {r.fund_id: r for r in scores.sector_concentration(_typed(spark, two[0], [two[1], five[1], none[1], nameless[1]])).collect()}
    assert set(out) == {"two", "five"}
    assert out["two"].score == pytest.approx(5.0) and out["two"].band == "Média Diversificação"
    assert out["five"].band == "Alta Diversificação"


def test_assignor_concentration_rescales_listed_assignors(spark):
    cols = ["CNPJ_FUNDO_CLASSE", "DENOM_SOCIAL", "DT_COMPTC", "TAB_I2A12_PR_CEDENTE_1"] + [f"TAB_I2B12_PR_CEDENTE_{i}" for i in range(1, 4)] + ["source_member"]
    r = scores.assignor_concentration(_typed(spark, cols, [("f", "A", D, "50", "12", None, "0", MEMBER_I)])).first()
    assert (r.hhi, r.score, r.band) == (1.0, 0.0, "Baixa Diversificação")


def test_subordination_counts_protective_classes_once(spark):
    iv = _typed(spark, ["CNPJ_FUNDO_CLASSE", "DENOM_SOCIAL", "DT_COMPTC", "TAB_IV_A_VL_PL", "source_member"],
                [("f", "A", D, "1000", "m"), ("z", "Z", D, "0", "m"), ("s", "S", D, "10", "m")])
    x2 = _typed(spark, ["CNPJ_FUNDO_CLASSE", "DENOM_SOCIAL", "DT_COMPTC", "TAB_X_CLASSE_SERIE", "TAB_X_QT_COTA", "TAB_X_VL_COTA", "source_member"],
                [("f", "A", D, "Senior", "70", "10", "m"), ("f", "A", D, "SUBORDINADA", "20", "10", "m"),
                 ("f", "A", D, "Subordinada Mezanino", "10", "10", "m"), ("z", "Z", D, "mezanino a", "1", "1", "m"),
                 ("s", "S", D, "Sênior", "5", "5", "m")])
    out = {r.fund_id: r for r in scores.subordination(iv, x2).collect()}
    assert set(out) == {"f", "z"}
    assert out["f"].subordinated_value == pytest.approx(300.0) and out["f"].subordination_pct == pytest.approx(30.0)
    assert out["z"].subordination_pct is None


def test_holder_retention_skips_missing_months(spark):
    cols = ["CNPJ_FUNDO_CLASSE", "DENOM_SOCIAL", "DT_COMPTC", "TAB_X_CLASSE_SERIE", "TAB_X_NR_COTST", "source_member"]
    rows = [("f", "Old", "2025-01-31", "a", "10", "m"), ("f", "Old", "2025-01-31", "b", "5", "m"),
            ("f", "Old", "2025-02-28", "a", "18", "m"), ("f", "New", "2025-04-30", "a", "12", "m"),
            ("f", "Alt", "2025-04-30", "b", None, "m")]
    out = scores.holder_retention(_typed(spark, cols, rows)).orderBy("period").collect()
    assert [r.holder_change for r in out] == [None, 3, -6]
    assert [r.holders for r in out] == [15, 18, 12]
    assert {r.fund_name for r in out} == {"New"}


def test_latest_snapshot_is_table_wide(spark):
    df = spark.createDataFrame([("a", dt.date(2025, 1, 31)), ("b", dt.date(2025, 2, 28))], "f string, DT_COMPTC date")
    assert [r.f for r in scores.latest_snapshot(df).collect()] == ["b"]


def test_per_filing_scores_do_not_shuffle(spark, data_root, capsys):
    from fundrisk import jobs

    tables = f"{data_root}/sf0.001"
    for job in (jobs.cash_protection, jobs.short_term_liquidity, jobs.long_term_exposure, jobs.performance_adherence):
        capsys.readouterr()
        job(spark, tables).explain()
        plan = capsys.readouterr().out
        main = plan.split("Subqueries")[0] if "Subqueries" in plan else plan
        main = main.split("Subquery")[0]
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
        assert "Exchange" not in main, plan
