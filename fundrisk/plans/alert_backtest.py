"""What the buying rule would have done in the past.

At the end of each month every assignor is judged by what its payers had paid until then, and
the judgement is set beside what became of the invoices it issued in the month after.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundrisk.functions.dates import iso_date
from fundrisk.functions.text import payer_key
from fundrisk.plans.payments import payer_invoices, payment_indicators, single_invoices
from fundrisk.plans.screening import ASSIGNOR, hard_alert


def alert_backtest(
    invoices: DataFrame, first: str = "2025-03-31", last: str = "2025-12-31", as_of: str = "2026-06-30", grace_days: int = 30
) -> DataFrame:
    """Each assignor's alert at the month ends from ``first`` to ``last``, and its next month's unpaid value.

    An assignor appears from the month of its first issued invoice. Its indicators are means over its distinct
    payers; payers without an indicator are left out, and a missing mean raises no alert. Of the next month's
    invoices those count that were due ``grace_days`` before ``as_of``; unpaid means not paid within these days.
    All month ends are measured in one pass: rows are multiplied by month only after they have been reduced to
    one per invoice or per pair of assignor and payer.
    """
    start, end = (F.trunc(F.to_date(F.lit(day)), "month") for day in (first, last))

    def month_ends(since: str):
        begin = F.greatest(start, F.trunc(since, "month"))
        months = F.when(begin <= end, F.sequence(begin, end, F.expr("interval 1 month")))
        return F.explode(F.transform(months, F.last_day)).alias("cut_off")

    # An invoice tells nothing about its payer before the first month in which it is due or paid.
    known = payer_invoices(invoices).withColumn("since", F.least("due", "paid")).where("since is not null")
    indicators = known.select("payer_key", "due", "paid", month_ends("since")).groupBy("payer_key", "cut_off").agg(*payment_indicators(F.col("cut_off")))
    pairs = (
        invoices.where(F.col(ASSIGNOR).isNotNull())
        .groupBy(F.col(ASSIGNOR).alias("assignor_id"), payer_key("id_pagador").alias("payer_key"))
        .agg(F.min(iso_date("dt_emissao")).alias("since"))
        .select("assignor_id", "payer_key", month_ends("since"))
    )
    means = [F.avg("liq").alias("liq"), F.avg("liq_q").alias("liq_q"), F.avg("late_6_15").alias("inad")]
    judged = pairs.join(indicators, ["payer_key", "cut_off"], "left").groupBy("cut_off", "assignor_id").agg(*means)
    alert = F.coalesce(hard_alert(F.col("liq"), F.col("liq_q"), F.col("inad")), F.lit(False))

    limit = F.date_add("due", grace_days)
    unpaid = F.col("paid").isNull() | (F.col("paid") > limit)
    outcome = (
        single_invoices(invoices)
        .where(limit <= F.to_date(F.lit(as_of)))
        .groupBy("assignor_id", F.last_day(F.add_months(F.trunc("issued", "month"), -1)).alias("cut_off"))
        .agg(F.count("*").alias("next_invoices"), F.sum("value").alias("next_value"), F.sum(F.when(unpaid, F.col("value")).otherwise(0.0)).alias("unpaid_value"))
    )
    return (
        judged.withColumn("alert", alert)
        .join(outcome, ["cut_off", "assignor_id"], "left")
        .fillna(0, ["next_invoices", "next_value", "unpaid_value"])
        .withColumn("unpaid_pct", F.try_divide(100.0 * F.col("unpaid_value"), "next_value"))
    )
