"""Typing an imported score table whose values arrive as text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundrisk.functions.dates import iso_date
from fundrisk.functions.numbers import plain_number


def cast_report_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast the listed text columns to ``date``, ``decimal(p,s)`` or ``double``; failures are NULL.

    Columns not listed stay as they are.
    """
    def typed(c: str):
        t = types.get(c)
        if t is None:
            return F.col(c)
        if t == "date":
            return iso_date(F.trim(F.col(c))).alias(c)
        return plain_number(F.col(c), t).alias(c)

    return df.select(*[typed(c) for c in df.columns])
