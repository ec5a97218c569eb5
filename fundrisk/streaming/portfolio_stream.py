"""Running per-assignor portfolio totals over an invoice file read as a stream.

The stream keeps one aggregate per (assignor, payer key) in Spark's state store: invoice count,
value and paid count. Each micro-batch emits the pairs it changed (update mode) and appends
them, tagged with the batch id, to a table. The current totals take each pair's row of the
greatest batch id and sum per assignor, so distinct payers stay exact. A batch replayed after a
restart rewrites identical rows under the same id, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fundrisk.functions.text import payer_key
from fundrisk.plans.screening import ASSIGNOR, invoice_value


def start_portfolio_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    out_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream over invoice files landing at ``source``; state and updates go to ``out_dir``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    invoices = reader.parquet(source)
    pairs = (
        invoices.where(F.col(ASSIGNOR).isNotNull())
        .select(
            F.col(ASSIGNOR).alias("assignor_id"),
            payer_key("id_pagador").alias("payer_key"),
            invoice_value().alias("_value"),
            F.col("dt_pagamento").isNotNull().alias("_paid"),
        )
        .groupBy("assignor_id", "payer_key")
        .agg(F.count(F.lit(1)).alias("invoices"), F.sum("_value").alias("value"), F.count_if("_paid").alias("paid"))
    )

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(f"{out_dir}/pairs")

    w = (
        pairs.writeStream.outputMode("update")
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .foreachBatch(append)
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def portfolio_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current totals per assignor from the pair updates written so far."""
    pairs = spark.read.parquet(f"{out_dir}/pairs")
    latest = pairs.groupBy("assignor_id", "payer_key").agg(
        F.max_by(F.struct("invoices", "value", "paid"), "batch_id").alias("_p")
    )
    return latest.groupBy("assignor_id").agg(
        F.sum("_p.invoices").cast("bigint").alias("invoices"),
        F.count("payer_key").cast("bigint").alias("payers"),
        F.sum("_p.value").alias("total_value"),
        F.sum("_p.paid").cast("bigint").alias("paid_invoices"),
    )


def run_portfolio_stream(spark: SparkSession, source: str, schema: StructType, out_dir: str) -> DataFrame:
    """Process every invoice file landed so far and return the current totals."""
    start_portfolio_stream(spark, source, schema, out_dir).awaitTermination()
    return portfolio_totals(spark, out_dir)
