"""Importing a published score table delivered as one JSON array of records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_json_records(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """One row per object of the top-level array; absent keys are NULL, unknown keys ignored.

    A JSON document cannot be split, so each file is parsed by one task; large score tables
    should be delivered as several documents.
    """
    return (
        spark.read.schema(schema)
        .option("multiLine", True)
        .option("dateFormat", "yyyy-MM-dd")
        .option("mode", "PERMISSIVE")
        .json(path)
    )
