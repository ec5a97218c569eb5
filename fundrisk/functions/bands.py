"""Threshold bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def classify_bands(
    value: Column,
    bands: Sequence[tuple[str, float, str]],
    default: str,
    null_label: str | None = None,
) -> Column:
    """Label of the first band whose test passes, else ``default``.

    ``bands`` holds ``(op, threshold, label)`` with ``op`` one of ``>=``, ``>``, ``<=``, ``<``.
    The value is rounded to 9 decimals first. A NULL value gets ``null_label`` when given,
    otherwise ``default``.
    """
    v = F.round(value, 9)
    ops = {
        ">=": lambda t: v >= t,
        ">": lambda t: v > t,
        "<=": lambda t: v <= t,
        "<": lambda t: v < t,
    }
    expr = F.when(value.isNull(), F.lit(null_label if null_label is not None else default))
    for op, threshold, label in bands:
        expr = expr.when(ops[op](F.lit(threshold)), F.lit(label))
    return expr.otherwise(F.lit(default))
