"""Concentration of exposures: long form, Herfindahl index and top shares.

Exposures are columns of a wide filing row (sectors, assignors). ``unpivot_positive`` turns them
into rows, keeping values above 0. ``concentration`` then computes, per group:

* ``hhi``: the sum of squared shares, share = value / the group's total,
* ``top1_share``: the largest share, and ``top3_share``: the sum of the three largest.

The plan is skew-safe and reads the entries twice: sums and sums of squares are partial
aggregates (map-side combine) whose small result gives the group totals by a window, and the
top three come from a ``row_number`` filter, which Spark executes as a per-partition group limit
before the shuffle, so a group holding a third of all entries sends only a few rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def unpivot_positive(
    df: DataFrame,
    ids: Sequence[str],
    columns: Sequence[str],
    name_col: str = "category",
    value_col: str = "value",
) -> DataFrame:
    """Wide to long over ``columns``, keeping numeric values above 0; repeats stay repeated."""
    long = df.unpivot(list(ids), list(columns), name_col, value_col)
    return long.where(F.col(value_col) > 0)


def concentration(
    entries: DataFrame,
    group: Sequence[str],
    subgroup: Sequence[str] = (),
    value_col: str = "value",
    top_k: int = 3,
) -> DataFrame:
    """HHI per ``group + subgroup`` with shares over ``group``, and top shares per ``group``.

    Returns one row per distinct ``group + subgroup`` with ``hhi``, ``top1_share`` and
    ``top3_share`` (the sum of the ``top_k`` largest shares; ties add no rows).
    """
    group = list(group)
    keys = group + list(subgroup)
    v = F.col(value_col).cast("double")
    per_key = entries.groupBy(*keys).agg(F.sum(v * v).alias("_sq"), F.sum(v).alias("_sum"), F.max(v).alias("_max"))
    by_group = Window.partitionBy(*group)
    stats = per_key.select(
        *keys, "_sq",
        F.sum("_sum").over(by_group).alias("_total"),
        F.max("_max").over(by_group).alias("_max"),
    )
    top = (
        entries.select(*group, v.alias("_v"))
        .withColumn("_rn", F.row_number().over(Window.partitionBy(*group).orderBy(F.col("_v").desc())))
        .where(F.col("_rn") <= top_k)
        .groupBy(*group)
        .agg(F.sum("_v").alias("_top"))
    )
    return stats.join(top, group).select(
        *keys,
        (F.col("_sq") / (F.col("_total") * F.col("_total"))).alias("hhi"),
        (F.col("_max") / F.col("_total")).alias("top1_share"),
        (F.col("_top") / F.col("_total")).alias("top3_share"),
    )
