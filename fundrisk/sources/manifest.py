"""The manifest of landed monthly archives, and the newest month it can serve."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Last path segment of a monthly archive: lower case, month 01 to 12.
ARCHIVE_NAME = r"(^|/)inf_mensal_fidc_([0-9]{4}(0[1-9]|1[0-2]))\.zip$"


def archive_months(manifest: DataFrame) -> DataFrame:
    """One row per landed monthly archive: ``month`` (first day) and ``path``."""
    ym = F.regexp_extract("path", ARCHIVE_NAME, 2)
    return manifest.where(F.col("path").rlike(ARCHIVE_NAME)).select(
        F.to_date(ym, "yyyyMM").alias("month"), "path"
    )


def latest_available_period(manifest: DataFrame, as_of: dt.date | str, lookback: int = 12) -> DataFrame:
    """Newest month with an archive among the as-of month and the ``lookback - 1`` months before.

    Returns one row (``period``, the first day of that month). When no candidate month has an
    archive the query fails at execution with an error.
    """
    as_of_month = F.trunc(F.lit(str(as_of)).cast("date"), "month")
    first = F.add_months(as_of_month, -(lookback - 1))
    newest = (
        archive_months(manifest)
        .where(F.col("month").between(first, as_of_month))
        .agg(F.max("month").alias("period"))
    )
    return newest.select(
        F.when(F.col("period").isNull(), F.raise_error(F.lit("no monthly archive landed in the window")))
        .otherwise(F.col("period"))
        .cast("date")
        .alias("period")
    )


def anchor_month(manifest: DataFrame, as_of: dt.date | str, lookback: int = 12) -> Column:
    """The newest available month as a lazy scalar subquery, usable in any filter."""
    return latest_available_period(manifest, as_of, lookback).scalar()
