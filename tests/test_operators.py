"""Operators against brute-force computations on rows built here."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fundrisk.operators import concentration, cross_filter, global_rank, limit_per_group, one_row_per_key


def test_global_rank_equals_a_single_sorted_numbering(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.randint(0, 50), rnd.choice(["a", "b", None])) for i in range(2000)]
    df = spark.createDataFrame(rows, "id int, v int, s string").repartition(13)
    order = [F.col("v").desc(), F.col("s").asc_nulls_last(), F.col("id").asc()]
    got = {r.id: r["rank"] for r in global_rank(df, order, partitions=7).collect()}
    want = {r.id: r.rn for r in df.withColumn("rn", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want


def test_global_rank_of_nothing(spark):
    df = spark.createDataFrame([], "id int")
    assert global_rank(df, [F.col("id")]).count() == 0


def test_limit_per_group_with_a_hot_group(spark):
    rows = [("hot", i) for i in range(5000)] + [("cold", i) for i in range(3)]
    df = spark.createDataFrame(rows, "g string, v int").repartition(8)
    out = limit_per_group(df, ["g"], [F.col("v").desc()], 4).collect()
    hot = sorted((r["rank"], r.v, r.omitted) for r in out if r.g == "hot")
    assert hot == [(1, 4999, 4996), (2, 4998, 4996), (3, 4997, 4996), (4, 4996, 4996)]
    assert sorted(r.v for r in out if r.g == "cold") == [0, 1, 2] and {r.omitted for r in out if r.g == "cold"} == {0}


def test_concentration_matches_pandas(spark):
    rnd = random.Random(3)
    rows = [(f"f{rnd.randint(0, 20)}", rnd.choice(["n1", "n2"]), float(rnd.randint(1, 100))) for _ in range(600)]
    rows += [("hot", "n1", float(v)) for v in range(1, 3000)]
    df = spark.createDataFrame(rows, "fund string, name string, value double")
    got = {(r.fund, r.name): r for r in concentration(df, ["fund"], ["name"]).collect()}
    pdf = pd.DataFrame(rows, columns=["fund", "name", "value"])
    pdf["share"] = pdf["value"] / pdf.groupby("fund")["value"].transform("sum")
    for (fund, name), g in pdf.groupby(["fund", "name"]):
        all_shares = pdf.loc[pdf.fund == fund, "share"].sort_values(ascending=False)
        r = got[(fund, name)]
        assert r.hhi == pytest.approx((g["share"] ** 2).sum())
        assert r.top1_share == pytest.approx(all_shares.iloc[0])
        assert r.top3_share == pytest.approx(all_shares.iloc[:3].sum())
    assert len(got) == pdf.groupby(["fund", "name"]).ngroups


def test_concentration_properties_hold(spark, data_root):
    from fundrisk import jobs

    for r in jobs.sector_exposures(spark, f"{data_root}/sf0.01").groupBy("fund_id", "period").agg(F.sum("share").alias("s")).collect():
        assert r.s == pytest.approx(1.0)
    for r in jobs.sector_concentration(spark, f"{data_root}/sf0.01").collect():
        assert r.top1_share <= r.top3_share + 1e-12 <= 1 + 1e-9
        assert 0 <= r.score <= 10


def test_cross_filter_never_multiplies_rows(spark):
    target = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), (None, 3)], "fund_name string, v int")
    selection = spark.createDataFrame([("a",), ("a",), ("a",), (None,)], "fund_name string")
    assert sorted(r.v for r in cross_filter(target, selection, ["fund_name"]).collect()) == [1, 1]


def test_one_row_per_key_takes_the_greatest_row(spark):
    df = spark.createDataFrame([("k", "b", None), ("k", "b", 2), ("k", "a", 9), ("j", None, 1)], "key string, name string, x int")
    got = {r.key: (r.name, r.x) for r in one_row_per_key(df, ["key"], ["name", "x"]).collect()}
    assert got == {"k": ("b", 2), "j": (None, 1)}


def test_results_do_not_depend_on_partitioning(spark, data_root):
    from fundrisk.plans import screening

    inv = spark.read.parquet(f"{data_root}/sf0.01/invoices.parquet")
    pay = spark.read.parquet(f"{data_root}/sf0.01/payers.parquet")
    a = sorted(tuple(r) for r in screening.assignor_screening(inv, pay).select("assignor_id", "rank", "verdict").collect())
    b = sorted(tuple(r) for r in screening.assignor_screening(inv.repartition(17), pay.repartition(3)).select("assignor_id", "rank", "verdict").collect())
    assert a == b


def test_global_rank_with_coalesced_ranges(spark):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        rnd = random.Random(5)
        df = spark.createDataFrame([(i, rnd.random()) for i in range(500)], "id int, v double").repartition(9)
        order = [F.col("v").desc(), F.col("id").asc()]
        got = {r.id: r["rank"] for r in global_rank(df, order).collect()}
        want = {r.id: r.rn for r in df.withColumn("rn", F.row_number().over(Window.orderBy(*order))).collect()}
        assert got == want
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def test_period_delta_skips_missing_periods(spark):
    from fundrisk.operators import period_delta

    df = spark.createDataFrame([("f", 1, 10), ("f", 2, 18), ("f", 4, 12), ("g", 2, 5)], "k string, p int, v int")
    got = {(r.k, r.p): (r.prev, r.change) for r in period_delta(df, ["k"], "p", "v", "prev", "change").collect()}
    assert got == {("f", 1): (None, None), ("f", 2): (10, 8), ("f", 4): (18, -6), ("g", 2): (None, None)}


def test_share_of_group_sums_to_one(spark):
    from fundrisk.operators import share_of_group

    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 2.0)], "g string, v double")
    got = sorted((r.g, r.share) for r in share_of_group(df, ["g"], "v").collect())
    assert got == [("a", 0.25), ("a", 0.75), ("b", 1.0)]


def test_limits_and_ranks_are_deterministic_under_repartitioning(spark, data_root):
    from fundrisk.plans import reports, screening

    import oracle
    from fundrisk import jobs

    inv = spark.read.parquet(f"{data_root}/odd/invoices.parquet")
    a = [tuple(r) for r in screening.invoice_delay(inv).collect()]
    b = [tuple(r) for r in screening.invoice_delay(inv.repartition(11)).collect()]
    assert oracle.normalised(a) == oracle.normalised(b)
    liq = jobs.short_term_liquidity(spark, f"{data_root}/odd")
    x = [tuple(r) for r in reports.rank_by_liquidity(liq).collect()]
    y = [tuple(r) for r in reports.rank_by_liquidity(liq.repartition(5)).collect()]
    assert oracle.normalised(x) == oracle.normalised(y)


def test_global_rank_keeps_wide_rows(spark):
    """Columns outside the ordering must not change ranks, whatever the number of ranges."""
    rows = spark.range(50_000).select(
        "id", F.xxhash64("id").alias("v"), *[F.sha2(F.concat_ws("-", "id", F.lit(k)), 256).alias(f"wide_{k}") for k in range(4)]
    )
    order = [F.col("v").desc(), F.col("id").asc()]
    for partitions in (None, 50):
        got = global_rank(rows, order, partitions=partitions)
        ordered = [r.v for r in got.orderBy("rank").select("v").collect()]
        assert ordered == sorted(ordered, reverse=True)
        assert got.agg(F.count("*"), F.countDistinct("rank"), F.min("rank"), F.max("rank")).first()[:] == (50_000, 50_000, 1, 50_000)


def test_undated_rows_have_only_white_space(spark):
    from fundrisk.plans.refresh import reject_reason

    rows = spark.createDataFrame([("\t",), ("  ",), (None,), ("x",), ("2026-01-31",)], "d string")
    got = [r[0] for r in rows.select(reject_reason(F.col("d"), F.lit("2026-01-01").cast("date"))).collect()]
    assert got == ["undated", "undated", "undated", "bad_date", None]


def test_small_payer_groups_are_counted_closely(spark):
    from fundrisk.plans.screening import approx_payer_reach

    invoices = spark.range(75_000).select(
        (F.col("id") / 15).cast("long").cast("string").alias("id_beneficiario"), F.col("id").cast("string").alias("id_pagador")
    )
    assert approx_payer_reach(invoices).where("abs(payers_approx - 15) > 0.75").count() == 0
