"""Selections carried over several links, and total rows; all rows are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fundrisk import jobs
from fundrisk.plans import selection
from fundrisk.plans.reports import report_totals


def test_routes_follow_links_in_both_directions():
    links = [("a", "b", "k"), ("b", "c", "m"), ("d", "c", "m"), ("a", "d", "k"), ("x", "y", "k")]
    assert selection.routes(links, "c") == [("c", "b", "m"), ("c", "d", "m"), ("b", "a", "k")]
    assert selection.routes(links, "y") == [("y", "x", "k")]


def test_a_selection_reaches_every_linked_table_and_multiplies_no_row(spark):
    schema = "fund_id string, fund_name string, band string"
    tables = {
        "one": spark.createDataFrame([("1", "A", "low"), ("1", "A", "low"), ("2", "B", "high"), (None, "C", "low")], schema),
        "two": spark.createDataFrame([("1", "X", ""), ("1", "X", ""), ("1", None, ""), ("2", "Y", ""), (None, "Z", "")], schema),
        "three": spark.createDataFrame([("7", "X", ""), ("8", "Y", ""), ("9", None, ""), ("9", "X", "")], schema),
        "far": spark.createDataFrame([("0", "Q", "")], schema),
    }
    links = [("two", "one", "fund_id"), ("three", "two", "fund_name")]
    kept = selection.carry_selection(tables, links, "one", "band = 'low'")
    counts = {name: sorted((r.fund_id or "", r.fund_name or "") for r in df.collect()) for name, df in kept.items()}
    assert counts == {
        "one": [("", "C"), ("1", "A"), ("1", "A")],
        "two": [("1", ""), ("1", "X"), ("1", "X")],
        "three": [("7", "X"), ("9", "X")],
        "far": [("0", "Q")],
    }
    nothing = selection.carry_selection(tables, links, "three", "fund_name = 'none'")
    assert [nothing[name].count() for name in ("three", "two", "one", "far")] == [0, 0, 0, 1]
    with pytest.raises(ValueError, match="unknown table"):
        selection.carry_selection(tables, links, "four", "true")


def test_report_selection_of_the_score_tables(spark, data_root):
    tables = f"{data_root}/odd"
    scores = {name: [r.asDict() for r in job(spark, tables).collect()] for name, job in jobs.SCORE_JOBS.items()}
    kept = scores | {"sector_concentration": [r for r in scores["sector_concentration"] if r["band"] == "Baixa Diversificação"]}
    for here, there, key in selection.routes(selection.SCORE_LINKS, "sector_concentration"):
        keys = {r[key] for r in kept[here]} - {None}
        kept[there] = [r for r in scores[there] if r[key] in keys]
    want = {}
    for name, rows in kept.items():
        for r in rows:
            want[name, r["fund_id"], r["fund_name"]] = want.get((name, r["fund_id"], r["fund_name"]), 0) + 1
    got = {(r.score, r.fund_id, r.fund_name): r.row_count for r in jobs.report_selection(spark, tables).collect()}
    assert got == want and 0 < len(kept["short_term_liquidity"]) < len(scores["short_term_liquidity"])


def test_totals_measure_all_rows_at_once(spark):
    cash = spark.createDataFrame([("A", 1.0, 2.0, 0.5), ("A", 1.0, 4.0, 0.25), ("B", 3.0, 3.0, 1.0), ("B", 9.0, 9.0, 0.0)], "fund_name string, cash double, total_assets double, cash_ratio double")
    sectors = spark.createDataFrame([("A", "x", 10.0), ("A", "x", 20.0), ("B", "y", 60.0)], "fund_name string, band string, top1_pct double")
    adherence = spark.createDataFrame([], "fund_name string, band string, expected double, actual double, score double")
    sanctions = spark.createDataFrame([("f", "1", 5.0), ("f", "2", 5.0), ("g", "2", None)], "fund_id string, admin_id string, net_assets double")
    rows = report_totals(cash, sectors, adherence, sanctions, adherence.select("fund_name", F.col("actual").alias("net_assets"), F.col("actual").alias("subordinated_value"), F.col("score").alias("subordination_pct"))).collect()
    assert {(r.report_table, r.measure): r.total for r in rows} == {
        ("cash_detail", "cash_sum"): 5.0, ("cash_detail", "assets_sum"): 9.0, ("cash_detail", "ratio_sum"): 1.75,
        ("sector_detail", "top_sector"): pytest.approx(0.3),
        ("adherence_detail", "expected_sum"): None, ("adherence_detail", "actual_sum"): None, ("adherence_detail", "adherence"): None,
        ("administrator_exposure", "funds"): 2.0, ("administrator_exposure", "net_assets_sum"): 10.0,
        ("subordination_detail", "net_assets_sum"): None, ("subordination_detail", "subordinated_sum"): None, ("subordination_detail", "subordination"): None,
    }
