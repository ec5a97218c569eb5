"""Ranks over a whole result and limits per group, without funnelling rows into one task.

``global_rank`` numbers rows 1, 2, ... in a total order. A plain ``row_number()`` over an
unpartitioned window moves every row to a single partition; instead the rows are range
partitioned on the order, numbered inside each partition, and shifted by the row counts of
the partitions before them. Only one count per partition (a bounded, tiny table) is combined.
The numbered rows are checkpointed (to the cluster's reliable checkpoint folder) before they are
counted, so both readings see the same ranges.

``limit_per_group`` keeps the first n rows of each group and reports how many were left out.
The ``row_number() <= n`` filter runs as a per-partition group limit before the shuffle, so a
hot group does not send all its rows to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundrisk.session import ensure_checkpoint_dir


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``rank_col`` (bigint, 1-based) following ``order``, which must be a total order."""
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    numbered = ranged.sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    # the upper bits of a place are its range, the lower ones count the rows of the range
    placed = numbered.withColumn("_range", F.shiftright("_place", 33))
    sizes = placed.groupBy("_range").agg(F.count("*").alias("_n"), F.min("_place").alias("_first"))
    before = F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")
    offsets = sizes.select("_range", (before - F.col("_first") + 1).alias("_offset"))
    return (
        placed.join(F.broadcast(offsets), "_range")
        .withColumn(rank_col, F.col("_place") + F.col("_offset"))
        .drop("_range", "_place", "_offset")
    )


def limit_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
    omitted_col: str = "omitted",
) -> DataFrame:
    """First ``n`` rows per group in ``order``, numbered, with the group's rows beyond ``n``."""
    w = Window.partitionBy(*group).orderBy(*order)
    kept = df.withColumn(rank_col, F.row_number().over(w).cast("bigint")).where(F.col(rank_col) <= n)
    sizes = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_size"))
    return kept.join(sizes, list(group)).withColumn(
        omitted_col, F.greatest(F.col("_size") - n, F.lit(0)).cast("bigint")
    ).drop("_size")
