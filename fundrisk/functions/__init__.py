"""Column expressions shared by every job."""

from fundrisk.functions.numbers import (
    bounded_ratio,
    clip,
    coerce_numeric,
    leading_number,
    plain_number,
    ratio,
    round9,
    tolerance_score,
)
from fundrisk.functions.text import payer_key, ilike_any
from fundrisk.functions.dates import iso_date, member_month, member_table
from fundrisk.functions.bands import classify_bands

__all__ = [
    "bounded_ratio",
    "coerce_numeric",
    "tolerance_score",
    "clip",
    "leading_number",
    "plain_number",
    "ratio",
    "round9",
    "payer_key",
    "ilike_any",
    "iso_date",
    "member_month",
    "member_table",
    "classify_bands",
]
