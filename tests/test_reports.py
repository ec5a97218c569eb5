"""Worked cases for the report datasets, on score rows built here."""

from __future__ import annotations

import datetime as dt

import pytest

from fundrisk.plans import reports, screening

LIQ = "fund_id string, fund_name string, period date, short_term_value decimal(19,4), total_value decimal(19,4), liquidity_ratio double"
LT = "fund_id string, fund_name string, period date, total_receivables decimal(19,4), long_term_value decimal(19,4), long_term_ratio double"
SUB = "fund_id string, fund_name string, period date, net_assets decimal(19,4), subordinated_value double, subordination_pct double"
D = dt.date(2026, 6, 30)


def test_subordination_ranking_keeps_names_tied_with_the_last_liquid_one(spark):
    liq = spark.createDataFrame(
        [("1", "A", D, None, None, 0.9), ("2", "B", D, None, None, 0.5), ("3", "C", D, None, None, 0.5), ("4", "E", D, None, None, 0.1)], LIQ
    )
    sub = spark.createDataFrame(
        [("1", "A", D, None, 1.0, 10.0), ("2", "B", D, None, 1.0, 30.0), ("3", "C", D, None, 1.0, 20.0), ("4", "E", D, None, 1.0, 90.0),
         ("5", None, D, None, 1.0, None)], SUB
    )
    every = {r.fund_name: r["rank"] for r in reports.subordination_ranking(sub).collect()}
    assert every == {"E": 1, "B": 2, "C": 3, "A": 4}
    top = [(r.fund_name, r.subordination, r["rank"]) for r in reports.subordination_ranking(sub, liq, top_liquid=2).orderBy("rank").collect()]
    assert top == [("B", 0.3, 1), ("C", 0.2, 2), ("A", 0.1, 3)]


def test_names_with_the_same_ratios_rank_by_name(spark):
    # 0.1 + 0.2 + 0.3 depends on the order of addition
    ratios = [(0.1, 0.2, 0.3), (0.3, 0.2, 0.1), (0.2, 0.3, 0.1)]
    rows = [("1", f"n{k:02d}", D, None, None, ratio) for k in range(30) for ratio in ratios[k % 3]]
    liquidity = spark.createDataFrame(rows, LIQ)
    ranked = reports.rank_by_liquidity(liquidity.coalesce(1)).orderBy("rank").collect()
    assert [r.fund_name for r in ranked] == [f"n{k:02d}" for k in range(30)]


def test_single_value_flag_labels(spark):
    lt = spark.createDataFrame(
        [("1", "A", D, None, None, 0.521), ("2", "A", D, None, None, 0.521), ("3", "B", D, None, None, 0.2), ("4", "B", D, None, None, None),
         ("5", "C", D, None, None, None), ("6", "E", D, None, None, 0.1)], LT
    )
    liq = spark.createDataFrame([("1", "A", D, None, None, 0.7)], LIQ)
    got = {(r.metric, r.fund_name): (r.value, r.high, r.label) for r in reports.single_value_flag(lt, liq).collect()}
    assert got[("long_term", "A")] == (0.521, True, "52,10% ▲")
    assert got[("long_term", "B")] == (None, False, " ▼")
    assert got[("long_term", "C")] == (None, False, " ▼")
    assert got[("long_term", "E")] == (0.1, False, "10,00% ▼")
    assert got[("liquidity", "A")] == (0.7, True, None)


def test_join_calendar_covers_whole_years_with_portuguese_months(spark):
    holders = spark.createDataFrame(
        [("f", "A", dt.date(2025, 7, 31), 1, None, None), ("g", "B", dt.date(2025, 7, 31), 1, None, None), ("f", "A", dt.date(2026, 1, 31), 2, 1, 1)],
        "fund_id string, fund_name string, period date, holders bigint, previous_holders bigint, holder_change bigint",
    )
    cal = {r.calendar_date: r for r in reports.join_calendar(holders).collect()}
    assert len(cal) == 365 + 365
    jul = cal[dt.date(2025, 7, 31)]
    assert (jul.month_name, jul.quarter_no, jul.quarter, jul.day, jul.row_count) == ("julho", 3, "Qtr 3", 31, 2)
    assert cal[dt.date(2026, 3, 1)].month_name == "março" and cal[dt.date(2026, 3, 1)].row_count == 0


def test_sector_distribution_percentages(spark):
    rows = [(f"f{i}", "n", D, 0.5, 5.0, 50.0, 0.5, 1.0, 50.0, band) for i, band in enumerate(["x", "x", "x", "y"])]
    sectors = spark.createDataFrame(rows, "fund_id string, fund_name string, period date, hhi double, score double, score_100 double, "
                                          "top1_share double, top3_share double, top1_pct double, band string")
    got = {r.band: (r.funds, r.pct) for r in reports.sector_distribution(sectors).collect()}
    assert got == {"x": (3, 75.0), "y": (1, 25.0)}


def test_verdict_summary_lists_every_verdict(spark):
    df = spark.createDataFrame([("a", "Comprar"), ("b", "Comprar")], "assignor_id string, verdict string")
    got = {r.verdict: r.assignors for r in screening.verdict_summary(df).collect()}
    assert got == {"Comprar": 2, "Análise adicional": 0, "Não Comprar": 0, "Total": 2}


def test_market_kpis_are_null_without_rows(spark):
    cash = spark.createDataFrame([], "fund_id string, fund_name string, period date, cash decimal(19,4), total_assets decimal(19,4), cash_ratio double")
    liq = spark.createDataFrame([("1", "A", D, None, None, 0.2), ("2", "A", D, None, None, 0.4)], LIQ)
    lt = spark.createDataFrame([], LT)
    r = reports.market_risk_kpis(cash, liq, lt).first()
    assert r.mean_cash_ratio is None and r.mean_long_term_ratio is None
    assert r.mean_liquidity_ratio == pytest.approx(0.3) and r.liquidity_stddev == pytest.approx(0.1)
