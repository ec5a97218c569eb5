"""How invoices were paid: collection of monthly vintages and payment indicators of payers.

Invoice files repeat rows, and an open invoice may come again with its payment. Both jobs first
reduce the rows to one per invoice, with a partial aggregate, so repeats change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundrisk.functions.dates import iso_date
from fundrisk.functions.text import payer_key
from fundrisk.plans.screening import ASSIGNOR, invoice_value

AGES = [0, 30, 60, 90]


def single_invoices(invoices: DataFrame) -> DataFrame:
    """One row per assignor and invoice id with its earliest dates and greatest value, if issued and due are valid."""
    return (
        invoices.where(F.col(ASSIGNOR).isNotNull())
        .groupBy(F.col(ASSIGNOR).alias("assignor_id"), "id_boleto")
        .agg(
            F.min(iso_date("dt_emissao")).alias("issued"),
            F.min(iso_date("dt_vencimento")).alias("due"),
            F.min(iso_date("dt_pagamento")).alias("paid"),
            F.max(invoice_value()).alias("value"),
        )
        .where("issued is not null and due is not null")
    )


def collection_curves(invoices: DataFrame, as_of: str = "2026-06-30") -> DataFrame:
    """Value collected of each assignor's invoices of a month, by days after the due date.

    An age counts the invoices that had reached it at ``as_of``. Invoices without a valid issue
    or due date are left out; the percentage is NULL where nothing was due.
    """
    aged = single_invoices(invoices).withColumn("age", F.explode(F.array(*[F.lit(a) for a in AGES]))).withColumn("reached", F.date_add("due", F.col("age")))
    return (
        aged.where(F.col("reached") <= F.to_date(F.lit(as_of)))
        .groupBy("assignor_id", F.trunc("issued", "month").alias("issue_month"), F.col("age").cast("bigint").alias("age"))
        .agg(
            F.count("*").alias("invoices"),
            F.sum("value").alias("due_value"),
            F.sum(F.when(F.col("paid") <= F.col("reached"), F.col("value")).otherwise(0.0)).alias("collected_value"),
        )
        .withColumn("collected_pct", F.try_divide(100.0 * F.col("collected_value"), F.col("due_value")))
    )


def payer_invoices(invoices: DataFrame) -> DataFrame:
    """One row per payer key and invoice id with its earliest valid due and payment dates."""
    return (
        invoices.where(F.col("id_pagador").isNotNull())
        .groupBy(payer_key("id_pagador").alias("payer_key"), "id_boleto")
        .agg(F.min(iso_date("dt_vencimento")).alias("due"), F.min(iso_date("dt_pagamento")).alias("paid"))
    )


def payment_indicators(day: Column) -> list[Column]:
    """Aggregates over ``due`` and ``paid`` that give a payer's indicators as they stood on ``day``.

    ``liq`` and ``liq_q`` are the paid fractions of invoices due in the month of ``day`` and in
    the three months up to it; ``delay`` is the mean of days from due to payment and ``late_6_15``
    the fraction paid 6 to 15 days late. Payments after ``day`` do not count. An indicator is
    NULL where no invoice qualifies.
    """
    paid = F.when(F.col("paid") <= day, F.col("paid"))
    late = F.datediff(paid, "due")

    def paid_since(months_before: int) -> Column:
        first = F.add_months(F.trunc(day, "month"), -months_before)
        return F.avg(F.when(F.col("due").between(first, day), paid.isNotNull().cast("double")))

    return [
        paid_since(0).alias("liq"), paid_since(2).alias("liq_q"),
        F.avg(late).alias("delay"), F.avg(late.between(6, 15).cast("double")).alias("late_6_15"),
    ]


def payer_indicators_from_invoices(invoices: DataFrame, payers: DataFrame, as_of: str = "2026-06-30") -> DataFrame:
    """The :func:`payment_indicators` of every payer at ``as_of``, taken from its invoices instead of the payer file."""
    known = payers.select(payer_key("id_cnpj").alias("payer_key")).distinct().withColumn("found", F.lit(True))
    return (
        payer_invoices(invoices).groupBy("payer_key")
        .agg(F.count("*").alias("invoices"), *payment_indicators(F.to_date(F.lit(as_of))))
        .join(known, "payer_key", "left")
        .withColumn("in_payer_file", F.coalesce("found", F.lit(False)))
        .drop("found")
    )


def time_to_payment(invoices: DataFrame, as_of: str = "2026-06-30") -> DataFrame:
    """The share of each assignor's invoices still unpaid after each number of days from issue.

    Open invoices count for as long as they have been seen at ``as_of`` (the product-limit
    estimator), so recent invoices don't make an assignor look slow or fast. One row per ``assignor_id`` and
    ``day`` on which an invoice was paid. An invoice is a distinct assignor and invoice id with its
    earliest issue and payment dates; without an issue date up to ``as_of`` it is left out.
    Invoices are first counted by assignor and day, so a hot assignor has a few hundred rows in the windows.
    """
    end = F.to_date(F.lit(as_of))
    issued, paid = (F.min(iso_date(c)) for c in ("dt_emissao", "dt_pagamento"))
    each = invoices.where("id_beneficiario is not null").groupBy(F.col("id_beneficiario").alias("assignor_id"), "id_boleto")
    seen = each.agg(issued.alias("issued"), paid.alias("paid")).where(F.col("issued") <= end).withColumn("paid", F.when(F.col("paid") <= end, F.col("paid")))
    day = F.greatest(F.datediff(F.coalesce("paid", end), "issued"), F.lit(0)).cast("bigint")
    days = seen.groupBy("assignor_id", day.alias("day")).agg(F.count("*").alias("n"), F.count("paid").alias("paid"))
    by_day = Window.partitionBy("assignor_id").orderBy("day")
    at_risk = F.sum("n").over(Window.partitionBy("assignor_id").orderBy(F.col("day").desc()))
    share = F.product(1.0 - F.col("paid") / F.col("at_risk")).over(by_day)
    return days.withColumn("at_risk", at_risk).withColumn("unpaid_share", share).where("paid > 0").select("assignor_id", "day", "at_risk", "paid", "unpaid_share")


def roll_rates(invoices: DataFrame, first: str = "2025-01-31", last: str = "2026-05-31") -> DataFrame:
    """How each assignor's unpaid invoices move between ages from one month end to the next.

    An invoice issued by a month end is paid, current or late by up to 30, 60, 90 or more days. One
    row per assignor, month end from ``first`` to ``last``, state then and state a month later, with
    the share of the value that made this move. Invoices without a valid issue or due date are left out.
    """
    start, end = (F.trunc(F.to_date(F.lit(day)), "month") for day in (first, last))
    late = {"current": 0, "1-30": 30, "31-60": 60, "61-90": 90}

    def state(day: str) -> Column:
        past_due = F.datediff(day, "due")
        named = F.when(F.col("paid") <= F.col(day), "paid")
        for name, days in late.items():
            named = named.when(past_due <= days, name)
        return named.otherwise("over_90")

    # Months in which the invoice was issued, and unpaid at the end.
    until = F.least(end, F.coalesce(F.trunc("paid", "month"), end))
    months = F.when(F.greatest(start, F.trunc("issued", "month")) <= until, F.sequence(F.greatest(start, F.trunc("issued", "month")), until, F.expr("interval 1 month")))
    moves = (
        single_invoices(invoices)
        .select("assignor_id", "due", "paid", "value", F.explode(months).alias("month"))
        .withColumn("month_end", F.last_day("month"))
        .withColumn("next_end", F.last_day(F.add_months("month", 1)))
        .groupBy("assignor_id", "month_end", state("month_end").alias("from_state"), state("next_end").alias("to_state"))
        .agg(F.count("*").alias("invoices"), F.sum("value").alias("value"))
        .where("from_state != 'paid'")
    )
    whole = F.sum("value").over(Window.partitionBy("assignor_id", "month_end", "from_state"))
    return moves.withColumn("share_pct", F.try_divide(100.0 * F.col("value"), whole))
