"""Finding the payer meant by an invoice's payer id that no payer line has.

Two ids one typing error apart (a character missing, added or replaced, or two neighbours swapped)
become equal after at most one character is deleted from each. So unmatched ids and payer ids are joined
on all their forms with one character deleted, which finds every candidate without comparing
each id with each payer, and the candidates are then checked in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundrisk.functions.text import payer_key


def shortened(key: Column) -> Column:
    """The key itself and all its forms with one character deleted."""
    places = F.when(F.length(key) > 0, F.sequence(F.lit(1), F.length(key))).otherwise(F.array().cast("array<int>"))
    return F.array_union(F.array(key), F.transform(places, lambda k: F.concat(F.substring(key, F.lit(1), k - 1), F.substring(key, k + 1, F.length(key)))))


def one_error_apart(a: Column, b: Column) -> Column:
    """Whether one character is missing, added or replaced, or two neighbours are swapped."""
    distance = F.levenshtein(a, b)

    def swapped(k: Column) -> Column:
        return F.concat(F.substring(a, F.lit(1), k - 1), F.substring(a, k + 1, F.lit(1)), F.substring(a, k, F.lit(1)), F.substring(a, k + 2, F.length(a)))

    # only evaluated for ids of equal length with two replaced characters
    swap = F.when(
        (distance == 2) & (F.length(a) == F.length(b)), F.exists(F.sequence(F.lit(1), F.length(a) - 1), lambda k: swapped(k) == b)
    )
    return (distance == 1) | F.coalesce(swap, F.lit(False))


def payer_id_repair(invoices: DataFrame, payers: DataFrame) -> DataFrame:
    """Every payer key of the invoices that no payer line has, with the payers it may stand for.

    ``candidates`` are the payer keys one typing error away. With one candidate the key is ``repaired``, with
    more it is ``ambiguous`` and with none ``unknown``. Rows without a payer id are left out.
    """
    known = payers.select(payer_key("id_cnpj").alias("candidate")).where("candidate is not null").distinct()
    used = invoices.groupBy(payer_key("id_pagador").alias("payer_key")).agg(F.count("*").alias("invoices")).where("payer_key is not null")
    unmatched = used.join(known, F.col("payer_key") == F.col("candidate"), "left_anti")
    forms = unmatched.select("payer_key", F.explode(shortened(F.col("payer_key"))).alias("form"))
    met = forms.join(known.select("candidate", F.explode(shortened(F.col("candidate"))).alias("form")), "form").select("payer_key", "candidate").distinct()
    found = met.where(one_error_apart(F.col("payer_key"), F.col("candidate"))).groupBy("payer_key").agg(F.array_sort(F.collect_set("candidate")).alias("found"))
    candidates = F.coalesce("found", F.array().cast("array<string>"))
    n = F.size(candidates)
    return unmatched.join(found, "payer_key", "left").select(
        "payer_key",
        "invoices",
        candidates.alias("candidates"),
        F.when(n == 1, "repaired").when(n > 1, "ambiguous").otherwise("unknown").alias("status"),
        F.when(n == 1, F.get(candidates, F.lit(0))).alias("repaired_key"),
    )
