"""Worked cases for the column functions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fundrisk.functions import classify_bands, clip, iso_date, leading_number, member_month, member_table, payer_key, plain_number


def _one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_plain_number_rejects_malformed_text(spark):
    got = _one(spark, plain_number(F.col("v"), "double"), ["1,5", "12.5abc", "1e3", "NaN", " 12.50 ", "-", None, "-3"])
    assert got == [None, None, 1000.0, None, 12.5, None, None, -3.0]


def test_plain_number_decimal_and_bigint(spark):
    assert [str(x) for x in _one(spark, plain_number(F.col("v")), ["12.34567", "7"])] == ["12.3457", "7.0000"]
    assert _one(spark, plain_number(F.col("v"), "bigint"), ["140", " 9 ", "x"]) == [140, 9, None]


def test_leading_number_reads_like_parse_float(spark):
    got = _one(spark, leading_number(F.col("v")), ["1,5", "12.5abc", "1e3", "NaN", "  7", ".5", "-2.5x", None, "abc"])
    assert got == [1.0, 12.5, 1000.0, 0.0, 7.0, 0.5, -2.5, 0.0, 0.0]


def test_payer_key_drops_case_and_all_white_space(spark):
    got = _one(spark, payer_key(F.col("v")), [" AbC 12\t", "ab c12", "ABC12", None])
    assert got == ["abc12", "abc12", "abc12", None]


def test_iso_date_is_strict(spark):
    got = _one(spark, iso_date(F.col("v")), ["2025-01-31", "2025-02-30", "2025-1-31", " 2025-01-31", None])
    assert got == [dt.date(2025, 1, 31), None, None, None, None]


def test_member_name_parts(spark):
    df = spark.createDataFrame([("inf_mensal_fidc_tab_X_5_202509.csv",), ("other.csv",)], "m string")
    rows = df.select(member_month("m"), member_table("m")).collect()
    assert tuple(rows[0]) == (dt.date(2025, 9, 1), "X_5")
    assert tuple(rows[1]) == (None, None)


def test_clip_keeps_null(spark):
    assert _one(spark, clip(F.col("v"), 0.0, 1.0), [None, -1.0, 0.5, 2.0], "v double") == [None, 0.0, 0.5, 1.0]


def test_bands_round_before_comparing(spark):
    bands = [(">=", 8.0, "high"), (">=", 5.0, "medium")]
    got = _one(spark, classify_bands(F.col("v"), bands, "low"), [7.999999999999999, 5.0, 4.99, None], "v double")
    assert got == ["high", "medium", "low", "low"]


def test_coerce_numeric_policies(spark):
    from fundrisk.functions import coerce_numeric

    df = spark.createDataFrame([("1.5", "a"), ("x", "b")], "v string, k string")
    assert [r.v for r in coerce_numeric(df, ["v"], "null").collect()] == [1.5, None]
    assert [r.v for r in coerce_numeric(df, ["v"], "zero").collect()] == [1.5, 0.0]
    assert [r.k for r in coerce_numeric(df, ["v"], "drop").collect()] == ["a"]


def test_bounded_ratio_guards(spark):
    from fundrisk.functions import bounded_ratio

    df = spark.createDataFrame([(5.0, -10.0), (5.0, 0.0), (5.0, 2.0)], "n double, d double")
    nonzero = [r[0] for r in df.select(bounded_ratio(F.col("n"), F.col("d"))).collect()]
    positive = [r[0] for r in df.select(bounded_ratio(F.col("n"), F.col("d"), guard="positive")).collect()]
    assert nonzero == [0.0, None, 1.0] and positive == [None, None, 1.0]


def test_scan_table_by_path_or_name(spark, data_root):
    from fundrisk.sources.tables import scan_table

    path = f"{data_root}/sf0.001/payers.parquet"
    by_path = scan_table(spark, path, ["id_cnpj", "line_no"])
    assert by_path.columns == ["id_cnpj", "line_no"]
    by_path.createOrReplaceTempView("payer_lines")
    assert scan_table(spark, "payer_lines").count() == spark.read.parquet(path).count()
