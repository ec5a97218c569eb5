"""Dates: strict ISO parsing and the month a landed filing member belongs to."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
MEMBER_NAME = r"^inf_mensal_fidc_tab_(.+)_([0-9]{6})\.csv$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(c: Column | str) -> Column:
    """A valid ``YYYY-MM-DD`` calendar date, else NULL (no trimming, no lenient forms)."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def member_month(c: Column | str) -> Column:
    """First day of the month named by a member file name ``..._<YYYYMM>.csv``."""
    ym = F.regexp_extract(_col(c), MEMBER_NAME, 2)
    return F.when(ym != "", F.try_to_date(ym, "yyyyMM"))


def member_table(c: Column | str) -> Column:
    """The filing table code ``T`` of a member file name ``inf_mensal_fidc_tab_<T>_<YYYYMM>.csv``."""
    t = F.regexp_extract(_col(c), MEMBER_NAME, 1)
    return F.when(t != "", t)
