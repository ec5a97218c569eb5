"""The chance that an invoice stays unpaid after its due date, learned from how earlier invoices ended.

An invoice defaults if it is still unpaid ``GRACE_DAYS`` after it fell due. Until then its outcome
is open. What the model sees of an invoice was known on the day of issue: value, term, the
payer's indicators, and how many earlier invoices of the same payer and of the same assignor had
ended by that day, and how. Outcomes are split by time: the model learns from those known
before the held-out days, and is measured on the later ones.

Histories are built from one row per payer (or assignor) and day, so a hot key costs as many rows as
there are days. They are joined back to the invoices as one map of days for each key, so the invoices are
moved once for their assignor, and once for all that is known of their payer.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundrisk.functions.dates import iso_date
from fundrisk.functions.text import payer_key
from fundrisk.plans.screening import ASSIGNOR, SCREENED, invoice_value, payer_master
from fundrisk.session import run_dir

GRACE_DAYS = 15

# A history counts as if this many more invoices had ended, with the usual share of defaults.
PRIOR_INVOICES, PRIOR_SHARE = 10.0, 0.1


def invoice_outcomes(invoices: DataFrame, as_of: str) -> DataFrame:
    """One row per assignor and invoice id, with ``outcome_day`` and ``defaulted`` (NULL while open at ``as_of``)."""
    end = F.to_date(F.lit(as_of))
    single = (
        invoices.where(F.col(ASSIGNOR).isNotNull())
        .groupBy(F.col(ASSIGNOR).alias("assignor_id"), "id_boleto")
        .agg(
            F.min(payer_key("id_pagador")).alias("payer_key"),
            *[F.min(iso_date(c)).alias(name) for name, c in (("issued", "dt_emissao"), ("due", "dt_vencimento"), ("paid", "dt_pagamento"))],
            F.max(invoice_value()).alias("value"),
        )
        .withColumn("outcome_day", F.date_add("due", GRACE_DAYS + 1))
    )
    in_time = F.coalesce(F.col("paid") < F.col("outcome_day"), F.lit(False))
    return single.withColumn("defaulted", F.when(F.col("outcome_day") <= end, ~in_time))


def with_history(outcomes: DataFrame, key: str, name: str) -> DataFrame:
    """``outcomes`` with ``<name>_ended`` and ``<name>_share``: invoices of the same ``key`` that ended by the day of issue, and their defaults."""
    ended = outcomes.where("defaulted is not null").select(key, F.col("outcome_day").alias("day"), F.lit(1).alias("ended"), F.col("defaulted").cast("int").alias("lost"), F.lit(False).alias("asked"))
    asked = outcomes.select(key, F.col("issued").alias("day"), F.lit(0).alias("ended"), F.lit(0).alias("lost"), F.lit(True).alias("asked"))
    days = ended.union(asked).where(F.col(key).isNotNull() & F.col("day").isNotNull()).groupBy(key, "day").agg(F.sum("ended").alias("ended"), F.sum("lost").alias("lost"), F.max("asked").alias("asked"))
    so_far = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = days.select(key, "day", "asked", *[F.sum(c).over(so_far).alias(c) for c in ("ended", "lost")]).where("asked")
    by_day = F.map_from_entries(F.collect_list(F.struct("day", F.struct("ended", "lost"))))
    told = F.try_element_at("_by_day", F.col("issued"))
    ended, lost = (F.coalesce(told[c], F.lit(0)) for c in ("ended", "lost"))
    share = (lost + PRIOR_INVOICES * PRIOR_SHARE) / (ended + PRIOR_INVOICES)
    joined = outcomes.join(known.groupBy(key).agg(by_day.alias("_by_day")), key, "left")
    return joined.select(*outcomes.columns, ended.alias(f"{name}_ended"), share.alias(f"{name}_share"))


def _features(rows: DataFrame) -> tuple[DataFrame, list[str]]:
    """Columns for the model; a missing or odd number counts as 0, and ``known_payer`` tells payers without indicators apart."""

    def number(c: Column) -> Column:
        return F.when(F.isnan(c) | c.isNull(), 0.0).otherwise(c)

    columns = {
        "payer_share": F.col("payer_share"),
        "assignor_share": F.col("assignor_share"),
        "payer_seen": F.log1p(F.col("payer_ended").cast("double")),
        "assignor_seen": F.log1p(F.col("assignor_ended").cast("double")),
        "size": F.log1p(F.greatest(number(F.col("value")), F.lit(0.0))),
        "term": number(F.datediff("due", "issued").cast("double")),
        "known_payer": F.col("_found").isNotNull().cast("double"),
        **{f"payer_{c}": number(F.col(f"_{c}")) for c in SCREENED},
    }
    kept = ["assignor_id", "id_boleto", "payer_key", "due", "value", "outcome_day", "defaulted"]
    return rows.select(*kept, *[c.alias(name) for name, c in columns.items()]), list(columns)


def default_prediction(invoices: DataFrame, payers: DataFrame, as_of: str = "2026-06-30", held_out_days: int = 90) -> DataFrame:
    """Every invoice with its chance of default, and its outcome if that is known at ``as_of``.

    ``held_out`` marks outcomes of the last ``held_out_days``, which the model has not seen; use
    them to measure it. Invoices without a valid date or payer are scored by what is left. If the
    outcomes to learn from are all alike, every chance is their share of defaults (NULL without any).
    The payer file has no dates, so its indicators count as known for all invoices.
    """
    spark, folder = invoices.sparkSession, run_dir(invoices.sparkSession, "default-prediction")
    invoice_outcomes(invoices, as_of).write.option("compression", "zstd").parquet(f"{folder}/outcomes")
    rows = with_history(with_history(spark.read.parquet(f"{folder}/outcomes"), "assignor_id", "assignor"), "payer_key", "payer")
    indicators = payer_master(payers).select("payer_key", F.lit(True).alias("_found"), *[F.col(c).alias(f"_{c}") for c in SCREENED])
    rows, names = _features(rows.join(indicators, "payer_key", "left"))
    rows.write.option("compression", "zstd").parquet(f"{folder}/features")
    rows = spark.read.parquet(f"{folder}/features")

    held_out = F.col("defaulted").isNotNull() & (F.col("outcome_day") > F.date_sub(F.to_date(F.lit(as_of)), held_out_days))
    rows = rows.withColumn("held_out", held_out)
    seen = rows.where("defaulted is not null and not held_out").withColumn("label", F.col("defaulted").cast("double"))
    share = seen.agg(F.avg("label")).first()[0]
    if share is None or share in (0.0, 1.0):
        scored = rows.withColumn("default_chance", F.lit(share).cast("double"))
    else:
        vectors = VectorAssembler(inputCols=names, outputCol="features")
        model = LogisticRegression(maxIter=50, regParam=1e-4).fit(vectors.transform(seen).select("features", "label"))
        scored = model.transform(vectors.transform(rows)).withColumn("default_chance", vector_to_array("probability")[1])
    return scored.select("assignor_id", "id_boleto", "payer_key", "due", "value", "defaulted", "held_out", "default_chance")
