"""Reading the landed input tables of a deployment from one folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def scan_table(spark: SparkSession, source: str, columns: list[str] | None = None, jdbc: dict[str, str] | None = None) -> DataFrame:
    """Read a table by catalog name, by Parquet path, or over JDBC, keeping only ``columns``.

    For JDBC give the connection options (``url``, ``dbtable``, and for parallel reads
    ``partitionColumn``, ``lowerBound``, ``upperBound``, ``numPartitions``); ``source`` is then
    ignored.
    """
    if jdbc is not None:
        df = spark.read.format("jdbc").options(**jdbc).load()
    elif "/" in source or source.endswith(".parquet"):
        df = spark.read.parquet(source)
    else:
        df = spark.table(source)
    return df.select(*columns) if columns else df
