"""Broadcasts of tables whose size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a few numbers each, some 50 MB in memory.
MOST_ROWS = 1_000_000


def broadcast_if_small(rows: DataFrame, most: int = MOST_ROWS) -> DataFrame:
    """Mark ``rows``, a written table of narrow rows, for broadcast if it has ``most`` rows at most.

    Larger tables are returned as they are and take part in a shuffled join.
    """
    return F.broadcast(rows) if rows.count() <= most else rows
