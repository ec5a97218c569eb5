"""Streaming load of a filing table.

Landed filing rows are read as a file stream and go through the same rules as the monthly
refresh: rows that load are typed, filled and written partitioned by month, and refused rows are
written apart with their reason. Every month is stored; the refresh window applies when the tables
are read, so it can move between runs. Both
outputs use Spark's file sink, whose commit log makes each micro-batch land exactly once: a
stopped and restarted stream resumes from its checkpoint without losing or repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fundrisk.functions.dates import member_month
from fundrisk.plans.refresh import DEFAULT_AS_OF, reject_reason, window_bounds
from fundrisk.sources.filings import DATE, FUND, MEMBER, MONTH, type_filing_rows


def start_filing_ingest(
    spark: SparkSession,
    source: str,
    schema: StructType,
    code: str,
    out_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the loaded-rows and rejects streams of one filing table; returns both queries.

    ``out_dir`` holds ``loaded/`` (partitioned by month), ``rejects/`` and the checkpoints.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(source)
    dated = rows.withColumn(MONTH, member_month(F.col(MEMBER))).where(F.col(MONTH).isNotNull())
    window = dated.withColumn("_reason", reject_reason(F.col(DATE), F.col(MONTH)))
    loaded = type_filing_rows(window.where(F.col("_reason").isNull()).drop("_reason")).select(*schema.fieldNames(), MONTH)
    rejects = window.where(F.col("_reason").isNotNull()).select(
        F.lit(code).alias("filing_table"), F.col(MEMBER).alias("source_member"), F.col(FUND).alias("fund_id"),
        F.col(DATE).alias("filed_date"), F.col("_reason").alias("reason"),
    )

    def start(df: DataFrame, name: str, partition: list[str]) -> StreamingQuery:
        w = df.writeStream.format("parquet").option("checkpointLocation", f"{out_dir}/_checkpoints/{name}").outputMode("append")
        if partition:
            w = w.partitionBy(*partition)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
        return w.start(f"{out_dir}/{name}")

    return start(loaded, "loaded", [MONTH]), start(rejects, "rejects", [])


def loaded_table(spark: SparkSession, out_dir: str, manifest: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Rows of the refresh window committed so far by the loaded-rows stream, in the filing layout."""
    first, last = window_bounds(manifest, as_of)
    return spark.read.parquet(f"{out_dir}/loaded").where(F.col(MONTH).between(first, last)).drop(MONTH)


def rejects_table(spark: SparkSession, out_dir: str, manifest: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Refused rows of the refresh window committed so far by the rejects stream."""
    first, last = window_bounds(manifest, as_of)
    return spark.read.parquet(f"{out_dir}/rejects").where(member_month(F.col("source_member")).between(first, last))


def run_filing_ingest(spark: SparkSession, source: str, schema: StructType, code: str, manifest: DataFrame, out_dir: str,
                      as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Process everything landed so far and return the loaded rows."""
    for q in start_filing_ingest(spark, source, schema, code, out_dir):
        q.awaitTermination()
    return loaded_table(spark, out_dir, manifest, as_of)
