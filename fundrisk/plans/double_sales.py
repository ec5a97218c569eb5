"""Receivables that seem to have been sold twice.

The same claim sold to two buyers shows up as two invoices on one payer with one value and nearly
one due date, filed by different assignors. Due dates are cut into spans one day longer than the
tolerance, so a partner stands in the same span or the next, and an equality join finds every pair once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundrisk.functions.dates import iso_date
from fundrisk.functions.text import payer_key
from fundrisk.plans.screening import ASSIGNOR, invoice_value


def double_assignments(invoices: DataFrame, days: int = 5) -> DataFrame:
    """Pairs of invoices with one payer and value, due at most ``days`` apart, from different assignors.

    An invoice is a distinct assignor, invoice id and payer key with its earliest valid due date and
    greatest value, so repeated rows change nothing. Invoices without a due date, a positive value or
    one of the three ids are in no pair. Side ``a`` has the smaller assignor id.
    """
    each = (
        invoices.select(F.col(ASSIGNOR).alias("assignor"), F.col("id_boleto").alias("boleto"), payer_key("id_pagador").alias("payer_key"),
                        iso_date("dt_vencimento").alias("due"), invoice_value().alias("value"))
        .where("assignor is not null and boleto is not null and payer_key is not null")
        .groupBy("payer_key", "assignor", "boleto")
        .agg(F.min("due").alias("due"), F.max("value").alias("value"))
        .where("due is not null and value > 0")
        .withColumn("span", F.floor(F.unix_date("due") / (days + 1)))
    )
    side = F.struct("assignor", "boleto", "due")
    earlier = each.select("payer_key", "value", F.explode(F.array("span", F.col("span") + 1)).alias("span"), side.alias("x"))
    later = each.select("payer_key", "value", "span", side.alias("y"))
    in_order = "(x.due < y.due or x.due = y.due and x.assignor < y.assignor)"
    pairs = earlier.join(later, ["payer_key", "value", "span"]).where(f"x.assignor != y.assignor and {in_order} and datediff(y.due, x.due) <= {int(days)}")
    first, second = F.least("x", "y"), F.greatest("x", "y")  # structs compare by their first field, the assignor
    return pairs.select("payer_key", "value", first.alias("a"), second.alias("b")).select(
        "payer_key", "value", *[F.col(f"{s}.{c}").alias(f"{c}_{s}") for s in "ab" for c in ("assignor", "boleto", "due")]
    )
