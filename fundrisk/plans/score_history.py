"""The fund scores as each monthly refresh saw them, kept side by side.

A refresh for a month sees the filings of that month and of the eleven before, and its newest scores are those
dated in its own month. So one pass over the filings gives the scores of many refreshes: ratios
depend on one filing row, concentration and sanctions on the newest date of each month, and only the change
in holders looks back, to a previous period that its refresh could still see.

The history is stored by refresh month. A new run writes the months it is asked for and leaves the
others as they are; a rerun replaces them.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundrisk.plans import scores
from fundrisk.plans.refresh import WINDOW_MONTHS, months_loaded
from fundrisk.sources import sinks
from fundrisk.sources.filings import DATE, FUND, MONTH, assignor_columns, sector_leaf_columns
from fundrisk.operators.windows import period_delta

TABLE = "score_history"
VALUES = [
    "cash_ratio", "liquidity_ratio", "long_term_ratio", "adherence_score", "sector_score", "assignor_score", "subordination_pct", "holder_change",
    "case_count",
]


def _newest_of_month(df: DataFrame) -> DataFrame:
    """The rows dated on the newest date of their month, over all funds."""
    newest = df.groupBy(MONTH).agg(F.max(DATE).alias(DATE))
    return df.join(newest, [MONTH, DATE], "left_semi")


def _holder_changes(tab_x1: DataFrame) -> DataFrame:
    """Each fund's change in holders since its previous period, where that lies in the same refresh window."""
    totals = tab_x1.groupBy(FUND, DATE).agg(F.sum(F.coalesce("TAB_X_NR_COTST", F.lit(0))).alias("holders"))
    changes = period_delta(totals, [FUND], DATE, "holders", "previous", "holder_change")
    before = F.lag(DATE).over(Window.partitionBy(FUND).orderBy(DATE))
    visible = F.trunc("before", "month") >= F.add_months(F.trunc(DATE, "month"), -(WINDOW_MONTHS - 1))
    return changes.withColumn("before", before).select(
        F.col(FUND).alias("fund_id"), F.col(DATE).alias("period"), F.when(visible, F.col("holder_change")).alias("holder_change")
    )


def scores_by_refresh(filings: dict[str, DataFrame], case_counts: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """``refresh_month``, ``fund_id`` and the mean of each score, for refreshes from month ``first`` to ``last``.

    ``filings`` are landed filing tables by code, ``case_counts`` the sanction counts by administrator. A fund has a row where one of its
    score rows is dated in the refresh month; scores it has no value for are NULL.
    """
    start, end = F.lit(first), F.lit(last)
    back = F.add_months(start, -(WINDOW_MONTHS - 1))
    t = {code: months_loaded(df, back if code == "X_1" else start, end) for code, df in filings.items()}
    by_period = ("fund_id", "period")
    found: list[tuple[DataFrame, str, str]] = [
        (scores.cash_protection(t["I"]), "cash_ratio", "cash_ratio"),
        (scores.short_term_liquidity(t["X_5"]), "liquidity_ratio", "liquidity_ratio"),
        (scores.long_term_exposure(t["V"]), "long_term_ratio", "long_term_ratio"),
        (scores.performance_adherence(t["X_6"]), "adherence_score", "score"),
        (scores.concentration_score(_newest_of_month(t["II"]), sector_leaf_columns(t["II"].columns), by_period), "sector_score", "score"),
        (scores.concentration_score(_newest_of_month(t["I"]), assignor_columns(t["I"].columns), by_period), "assignor_score", "score"),
        (scores.subordination(t["IV"], t["X_2"]), "subordination_pct", "subordination_pct"),
        (_holder_changes(t["X_1"]), "holder_change", "holder_change"),
        (scores.sanctions_of(_newest_of_month(t["I"]), t["IV"], case_counts), "case_count", "case_count"),
    ]
    month = F.trunc("period", "month").alias("refresh_month")
    rows = reduce(
        DataFrame.unionByName,
        [df.select(month, "fund_id", F.lit(name).alias("score"), F.col(value).cast("double").alias("value")) for df, name, value in found],
    )
    means = [F.avg(F.when(F.col("score") == name, F.col("value"))).alias(name) for name in VALUES]
    return rows.where(F.col("refresh_month") >= start).groupBy("refresh_month", "fund_id").agg(*means)


def store_history(spark: SparkSession, history: DataFrame, warehouse: str, first: dt.date, last: dt.date) -> DataFrame:
    """Replace the months from ``first`` to ``last`` in the stored history and return all of it."""
    version = sinks.new_version_id()
    rows = history.withColumnRenamed("refresh_month", MONTH)
    sinks.write_months(rows, f"{warehouse}/{TABLE}", version)
    sinks.write_schema_marker(spark.createDataFrame([], rows.schema), f"{warehouse}/{TABLE}", version)
    written = spark.read.schema(rows.schema).parquet(f"{warehouse}/{TABLE}/version={version}").select(MONTH).distinct()
    fresh = {r[0] for r in written.collect()}
    stored = {m for m in sinks.current_months(spark, warehouse).get(TABLE, {}) if m is not None and first <= m <= last}
    entries = [(TABLE, m, version) for m in fresh] + [(TABLE, m, None) for m in stored - fresh]
    sinks.commit_months(spark, warehouse, [*entries, (TABLE, None, version)])
    return sinks.read_current(spark, warehouse, TABLE).withColumnRenamed(MONTH, "refresh_month").select("refresh_month", "fund_id", *VALUES)
