"""Properties of the scores on the landed tables and on generated entries."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fundrisk import jobs
from fundrisk.operators import concentration


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.01"


@pytest.mark.parametrize("job,col", [("cash_protection", "cash_ratio"), ("short_term_liquidity", "liquidity_ratio"),
                                     ("long_term_exposure", "long_term_ratio")])
def test_ratios_stay_in_the_unit_interval(spark, tables, job, col):
    df = getattr(jobs, job)(spark, tables)
    assert df.where((F.col(col) < 0) | (F.col(col) > 1)).count() == 0


def test_adherence_scores_stay_in_range(spark, tables):
    assert jobs.performance_adherence(spark, tables).where((F.col("score") < 0) | (F.col("score") > 100)).count() == 0


def test_holder_changes_add_up_to_last_minus_first(spark, tables):
    df = jobs.holder_retention(spark, tables)
    per_fund = df.groupBy("fund_id").agg(
        F.sum("holder_change").alias("changes"),
        F.max_by("holders", "period").alias("last"),
        F.min_by("holders", "period").alias("first"),
        F.count(F.lit(1)).alias("n"),
    ).where("n > 1")
    assert per_fund.where(F.col("changes") != F.col("last") - F.col("first")).count() == 0


@settings(max_examples=12, deadline=None)
@given(st.lists(st.integers(min_value=1, max_value=10_000), min_size=1, max_size=12), st.integers(min_value=2, max_value=1000))
def test_hhi_bounds_and_scale_invariance(spark, values, factor):
    rows = [("f", float(v)) for v in values]
    scaled = [("f", float(v) * factor) for v in values]
    a = concentration(spark.createDataFrame(rows, "fund string, value double"), ["fund"]).first()
    b = concentration(spark.createDataFrame(scaled, "fund string, value double"), ["fund"]).first()
    n = len(values)
    assert 1.0 / n - 1e-12 <= a.hhi <= a.top1_share + 1e-12
    assert a.top1_share <= a.top3_share + 1e-12 <= 1 + 1e-9
    assert a.hhi == pytest.approx(b.hhi) and a.top3_share == pytest.approx(b.top3_share)
