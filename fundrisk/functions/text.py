"""Text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def payer_key(c: Column | str) -> Column:
    """Payer id lower-cased with all white space (Unicode included) removed; NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(c, r"(?U)\s+", ""))


def ilike_any(c: Column | str, terms: list[str]) -> Column:
    """True when the text contains any of ``terms``, ignoring case."""
    c = F.col(c) if isinstance(c, str) else c
    low = F.lower(c)
    out = None
    for t in terms:
        cond = low.contains(t.lower())
        out = cond if out is None else (out | cond)
    return F.coalesce(out, F.lit(False))
