"""Time-series windows over per-fund panels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def period_delta(df: DataFrame, keys: Sequence[str], period: str, value: str, previous: str, change: str) -> DataFrame:
    """The previous reported ``value`` of each key (missing periods are skipped) and the change.

    Both are NULL on a key's first period. Rows must already be one per key and period.
    """
    prev = F.lag(value).over(Window.partitionBy(*keys).orderBy(period))
    return df.withColumn(previous, prev).withColumn(change, F.col(value) - F.col(previous))


def share_of_group(df: DataFrame, keys: Sequence[str], value: str, share: str = "share") -> DataFrame:
    """Each value over its group's total (the whole group as the window frame)."""
    total = F.sum(F.col(value).cast("double")).over(Window.partitionBy(*keys))
    return df.withColumn(share, F.col(value).cast("double") / total)
