"""The history of scores against separate refreshes, each with its own window."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fundrisk import jobs
from fundrisk.session import run_dir

SOURCES = {
    "cash_ratio": ("cash_protection", "cash_ratio"), "liquidity_ratio": ("short_term_liquidity", "liquidity_ratio"),
    "long_term_ratio": ("long_term_exposure", "long_term_ratio"), "adherence_score": ("performance_adherence", "score"),
    "sector_score": ("sector_concentration", "score"), "assignor_score": ("assignor_concentration", "score"),
    "subordination_pct": ("subordination", "subordination_pct"), "holder_change": ("holder_retention", "holder_change"),
    "case_count": ("administrator_sanctions", "case_count"),
}


def separate_refresh(spark, tables, month):
    """Fund to its scores, from the nine score jobs run for one month."""
    found = {}
    for name, (job, value) in SOURCES.items():
        rows = jobs.SCORE_JOBS[job](spark, tables, f"{month}-28").where(F.date_format("period", "yyyy-MM") == month)
        for r in rows.groupBy("fund_id").agg(F.avg(value).alias("mean")).collect():
            found.setdefault(r.fund_id, dict.fromkeys(SOURCES))[name] = r["mean"]
    return found


def test_history_equals_separate_refreshes(spark, data_root):
    tables, warehouse = f"{data_root}/odd", run_dir(spark, "test-history")
    history = jobs.score_history(spark, tables, "2025-07", "2026-06", warehouse).collect()
    assert {r.refresh_month.month for r in history} == set(range(1, 13))
    for month in ("2025-07", "2026-01", "2026-06"):
        got = {r.fund_id: r.asDict() for r in history if r.refresh_month.isoformat()[:7] == month}
        want = separate_refresh(spark, tables, month)
        assert got.keys() == want.keys() and len(got) > 10
        for fund, scores in want.items():
            for name, value in scores.items():
                assert got[fund][name] == (None if value is None else pytest.approx(value)), (month, fund, name)

    # a later run of one month replaces that month and no other
    again = jobs.score_history(spark, tables, "2026-06", "2026-06", warehouse).collect()
    key = lambda r: (r.refresh_month, r.fund_id)
    assert [key(r) for r in sorted(again, key=key)] == [key(r) for r in sorted(history, key=key)]
    assert any(r.refresh_month == dt.date(2025, 7, 1) for r in again)
