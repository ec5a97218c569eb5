"""Number parsing and bounded arithmetic.

Filings and uploads carry numbers as text. Two parsing rules are used:

* ``plain_number``: the trimmed text must be a plain decimal (optional sign, digits, an
  optional fraction and an optional exponent); anything else (``1234,56``, ``NaN``, ``-``,
  ``12.50abc``) is NULL. This is how filings are typed at load.
* ``leading_number``: the leading number of the text, the way a browser's ``parseFloat``
  reads it (``12.5abc`` -> 12.5, ``1,5`` -> 1), else 0. This is how uploaded invoice and payer
  files are read by the screening.

Both stay inside whole-stage codegen (regex guard plus ``try_cast``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
LEADING_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_number(c: Column | str, data_type: str = "decimal(19,4)") -> Column:
    """Parse trimmed text as a plain decimal into ``data_type``; NULL when malformed."""
    t = F.trim(_col(c))
    if data_type == "bigint":
        parsed = t.try_cast("decimal(38,4)").try_cast("bigint")
    else:
        parsed = t.try_cast(data_type)
    return F.when(t.rlike(PLAIN_DECIMAL), parsed)


def leading_number(c: Column | str, default: float | None = 0.0) -> Column:
    """Leading number of the text as a double, else ``default``."""
    s = F.regexp_replace(_col(c), r"(?U)^\s+", "")
    m = F.regexp_extract(s, LEADING_NUMBER, 0)
    parsed = F.when(m != "", m.try_cast("double"))
    if default is None:
        return parsed
    return F.coalesce(parsed, F.lit(default))


def clip(c: Column, low: float, high: float) -> Column:
    """Clip into [low, high], keeping NULL as NULL (``least``/``greatest`` would skip it)."""
    return F.when(c.isNull(), None).when(c < low, F.lit(low)).when(c > high, F.lit(high)).otherwise(c)


def ratio(num: Column, den: Column) -> Column:
    """num / den in double precision; NULL when the denominator is NULL or 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def round9(c: Column) -> Column:
    """Round to 9 decimals before comparing with a threshold, so that 7.999999999999999 is 8."""
    return F.round(c, 9)


def bounded_ratio(num: Column, den: Column, guard: str = "nonzero", low: float = 0.0, high: float = 1.0) -> Column:
    """num / den clipped to [low, high]; NULL unless the denominator passes ``guard``.

    ``guard`` is ``nonzero`` (any denominator but 0) or ``positive`` (denominator above 0).
    """
    ok = den > 0 if guard == "positive" else den != 0
    return F.when(ok, clip(ratio(num, den), low, high))


def tolerance_score(actual: Column, expected: Column, good: float, bad: float) -> Column:
    """100 when |actual - expected| <= good, falling linearly to 0 at ``bad``, clipped to [0, 100]."""
    gap = F.abs(actual - expected)
    return clip(F.lit(100.0) - (gap - good) / (bad - good) * 100.0, 0.0, 100.0)


def coerce_numeric(df, columns: list[str], on_bad: str = "null", data_type: str = "double"):
    """Parse text columns as plain numbers; a bad value becomes NULL (``null``), 0 (``zero``),
    or drops its row (``drop``)."""
    out = df
    for c in columns:
        parsed = plain_number(F.col(c), data_type)
        if on_bad == "zero":
            parsed = F.coalesce(parsed, F.lit(0).cast(data_type))
        out = out.withColumn(c, parsed)
    if on_bad == "drop":
        out = out.dropna(subset=list(columns))
    return out
