"""Selections across tables and one-row-per-key picks."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cross_filter(target: DataFrame, selection: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose keys equal a selected row's keys, each target row once.

    A left semi join never multiplies target rows, however many selected rows share a key,
    and NULL keys select nothing.
    """
    not_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    sel = selection.select(*keys).where(not_null)
    return target.join(sel.distinct(), list(keys), "left_semi")


def one_row_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str], prefix: str = "") -> DataFrame:
    """The greatest row of each key by ``order`` (NULLs lowest), as a partial aggregate.

    ``max(struct(order...))`` compares field by field with NULL lowest, and is computed
    map-side, so hot keys do not gather in one task.
    """
    picked = df.groupBy(*key).agg(F.max(F.struct(*order)).alias("_row"))
    return picked.select(*key, *[F.col(f"_row.{c}").alias(prefix + c) for c in order])


def lookup_with_default(df: DataFrame, dim: DataFrame, key: str, values: dict[str, object], dim_key: str | None = None) -> DataFrame:
    """Left lookup of ``values`` (column -> default) from a one-row-per-key dimension.

    A key missing from the dimension, or a NULL key, gets the defaults. The join strategy is
    left to Spark, which broadcasts the dimension only when its measured size allows.
    """
    right = dim.select(F.col(dim_key or key).alias(key), *values.keys())
    joined = df.join(right, key, "left")
    for col, default in values.items():
        joined = joined.withColumn(col, F.coalesce(F.col(col), F.lit(default)))
    return joined


def sum_product(df: DataFrame, keys: Sequence[str], quantity: str, price: str, out: str = "value") -> DataFrame:
    """Sum of quantity x price per key; rows where the product is NULL add nothing."""
    return df.groupBy(*keys).agg(F.sum(F.col(quantity) * F.col(price)).alias(out))
