"""Month-level maintenance of stored filing tables: idempotent month replacement and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundrisk.functions.dates import iso_date
from fundrisk.sources.filings import DATE


def replace_period(target: DataFrame, batch: DataFrame, month: str) -> DataFrame:
    """Replace one month of ``target`` with the batch rows dated in that month.

    Target rows dated in ``month`` (``YYYY-MM``) are dropped and the batch's rows of the month
    added, repeats kept. When the batch has no row of the month the target is returned
    unchanged, so an empty correction never erases a month; applying a batch twice gives the
    same rows. The emptiness test is a lazy ``EXISTS`` subquery.
    """
    first = F.to_date(F.lit(month + "-01"))
    in_month = F.trunc(F.col(DATE), "month") == first
    fresh = batch.where(in_month)
    keep = target.where(~F.coalesce(in_month, F.lit(False)) | ~fresh.exists())
    return keep.unionByName(fresh.select(*target.columns))


def expire_old_periods(df: DataFrame, anchor_month: str = "2026-06", months: int = 12) -> DataFrame:
    """Rows dated on or after the first month of the window ending at ``anchor_month``.

    Rows whose ``DT_COMPTC`` is missing or not a valid date are kept; values stay as filed.
    """
    cutoff = F.add_months(F.to_date(F.lit(anchor_month + "-01")), -(months - 1))
    parsed = iso_date(F.col(DATE))
    return df.where(parsed.isNull() | (parsed >= cutoff))
