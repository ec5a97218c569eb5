"""Reusable relational operators built from DataFrame primitives."""

from fundrisk.operators.concentration import concentration, unpivot_positive
from fundrisk.operators.ranking import global_rank, limit_per_group
from fundrisk.operators.relational import cross_filter, lookup_with_default, one_row_per_key, sum_product
from fundrisk.operators.windows import period_delta, share_of_group

__all__ = [
    "concentration",
    "unpivot_positive",
    "global_rank",
    "limit_per_group",
    "cross_filter",
    "one_row_per_key",
    "lookup_with_default",
    "sum_product",
    "period_delta",
    "share_of_group",
]
