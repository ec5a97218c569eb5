"""The monthly filing refresh.

A filing row belongs to the month named by its member file. The refresh picks the 12-month
window ending at the newest month with a landed archive, and for each window member loads the
rows whose ``DT_COMPTC`` is a valid date inside that month; every other row of a window member
is a reject with a reason. Loaded rows are typed and null-filled in one projection.

Everything is a lazy DataFrame: the anchor month is a scalar subquery over the manifest, so the
window filter is evaluated by the executors and nothing but that one date is planned in.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundrisk.functions.dates import iso_date, member_month
from fundrisk.sources import sinks
from fundrisk.sources.filings import (
    BY_CODE,
    DATE,
    FILING_TABLES,
    FUND,
    MEMBER,
    MONTH,
    type_filing_rows,
)
from fundrisk.sources.manifest import anchor_month, latest_available_period

DEFAULT_AS_OF = "2026-07-10"
# Tables are independent, so their writes are submitted as concurrent Spark jobs.
CONCURRENT_WRITES = 4
WINDOW_MONTHS = 12


def window_bounds(manifest: DataFrame, as_of: str = DEFAULT_AS_OF, months: int = WINDOW_MONTHS) -> tuple[Column, Column]:
    """First and last month (first days) of the refresh window, as lazy scalars."""
    anchor = anchor_month(manifest, as_of)
    return F.add_months(anchor, -(months - 1)), anchor


def reject_reason(date_text: Column, month: Column) -> Column:
    """Why a row of a member of ``month`` is refused; NULL when it loads."""
    parsed = iso_date(date_text)
    return (
        F.when(date_text.isNull() | ~date_text.rlike(r"\S"), F.lit("undated"))
        .when(parsed.isNull(), F.lit("bad_date"))
        .when(F.trunc(parsed, "month") != month, F.lit("out_of_month"))
    )


def window_member_rows(raw: DataFrame, manifest: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Raw rows of members inside the window, with ``period_month`` and ``_reason``."""
    first, last = window_bounds(manifest, as_of)
    month = member_month(F.col(MEMBER))
    return (
        raw.withColumn(MONTH, month)
        .where(F.col(MONTH).between(first, last))
        .withColumn("_reason", reject_reason(F.col(DATE), F.col(MONTH)))
    )


def months_loaded(raw: DataFrame, first: Column, last: Column) -> DataFrame:
    """The loaded form of one filing table for all members of the months from ``first`` to ``last``, with ``period_month``."""
    month = member_month(F.col(MEMBER))
    rows = raw.withColumn(MONTH, month).where(F.col(MONTH).between(first, last))
    return type_filing_rows(rows.where(reject_reason(F.col(DATE), F.col(MONTH)).isNull()))


def loaded_rows(raw: DataFrame, manifest: DataFrame, as_of: str = DEFAULT_AS_OF, keep_month: bool = False) -> DataFrame:
    """The loaded form of one filing table: window rows that pass, typed and filled."""
    rows = window_member_rows(raw, manifest, as_of).where(F.col("_reason").isNull()).drop("_reason")
    typed = type_filing_rows(rows)
    cols = list(raw.columns) + ([MONTH] if keep_month else [])
    return typed.select(*cols)


def rejected_rows(raw: DataFrame, code: str, manifest: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Refused rows of one filing table's window members, with the reason."""
    rows = window_member_rows(raw, manifest, as_of).where(F.col("_reason").isNotNull())
    return rows.select(
        F.lit(code).alias("filing_table"),
        F.col(MEMBER).alias("source_member"),
        F.col(FUND).alias("fund_id"),
        F.col(DATE).alias("filed_date"),
        F.col("_reason").alias("reason"),
    )


def all_rejects(raws: dict[str, DataFrame], manifest: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Refused rows of every filing table (keys of ``raws`` are table codes such as ``X_5``)."""
    parts = [rejected_rows(df, code, manifest, as_of) for code, df in raws.items()]
    return reduce(DataFrame.unionByName, parts)


def refresh_counts(raws: dict[str, DataFrame], manifest: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Rows loaded and refused per filing table and window month with a member.

    One pass per table over just two columns; the union is aggregated with one shuffle of
    pre-aggregated counts.
    """
    parts = [
        window_member_rows(df.select(DATE, MEMBER), manifest, as_of).select(
            F.lit(code).alias("filing_table"), MONTH, F.col("_reason").isNull().alias("_ok")
        )
        for code, df in raws.items()
    ]
    return (
        reduce(DataFrame.unionByName, parts)
        .groupBy("filing_table", MONTH)
        .agg(
            F.count_if(F.col("_ok")).alias("rows_loaded"),
            F.count_if(~F.col("_ok")).alias("rows_rejected"),
        )
        .select("filing_table", F.last_day(MONTH).alias("period"), "rows_loaded", "rows_rejected")
    )


COUNTS_SCHEMA = "filing_table string, period date, rows_loaded bigint, rows_rejected bigint"


def window_months(manifest: DataFrame, as_of: str = DEFAULT_AS_OF, months: int = WINDOW_MONTHS) -> list[dt.date]:
    """The window's months as dates (a one-row lookup of the manifest)."""
    anchor = latest_available_period(manifest, as_of).first()["period"]
    out = []
    for k in range(months - 1, -1, -1):
        y, m = divmod(anchor.year * 12 + anchor.month - 1 - k, 12)
        out.append(dt.date(y, m + 1, 1))
    return out


def refresh_filings(
    spark: SparkSession,
    raws: dict[str, DataFrame],
    manifest: DataFrame,
    warehouse: str,
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """Run the monthly refresh into ``warehouse`` and return the per-member counts.

    For every table, each window month with loaded rows gets a new version (typed and filled
    rows partitioned by month) and refused rows go to ``filing_rejects``; months without loaded
    rows keep their stored rows, and stored months before the window are dropped. Tables are
    written as concurrent jobs and committed together only when all are written, so readers see
    either the previous or the new state. A rerun writes identical rows.
    """
    version = sinks.new_version_id()
    state = sinks.current_months(spark, warehouse)
    counts = refresh_counts(raws, manifest, as_of).collect()
    first = window_months(manifest, as_of)[0]

    def write_table(code: str) -> list[tuple]:
        table = BY_CODE[code].table
        loaded = loaded_rows(raws[code], manifest, as_of, keep_month=True)
        fresh = [r["period"].replace(day=1) for r in counts if r["filing_table"] == code and r["rows_loaded"] > 0]
        entries = []
        if fresh:
            sinks.write_months(loaded, f"{warehouse}/{table}", version)
            entries = [(table, m, version) for m in fresh]
        if not fresh or None not in state.get(table, {}):
            sinks.write_schema_marker(loaded, f"{warehouse}/{table}", version)
            entries.append((table, None, version))
        return entries

    def write_rejects() -> list[tuple]:
        rejects = all_rejects(raws, manifest, as_of).withColumn(MONTH, member_month(F.col("source_member")))
        months = sorted({r["period"].replace(day=1) for r in counts if r["rows_rejected"] > 0})
        entries = []
        if months:
            sinks.write_months(rejects, f"{warehouse}/filing_rejects", version)
            entries = [("filing_rejects", m, version) for m in months]
        if not months or None not in state.get("filing_rejects", {}):
            sinks.write_schema_marker(rejects, f"{warehouse}/filing_rejects", version)
            entries.append(("filing_rejects", None, version))
        return entries

    tasks = [lambda c=code: write_table(c) for code in raws] + [write_rejects]
    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        entries = [e for f in [pool.submit(t) for t in tasks] for e in f.result()]
    tables = {BY_CODE[c].table for c in raws} | {"filing_rejects"}
    expired = [(t, m, None) for t in tables for m in state.get(t, {}) if m is not None and m < first]
    sinks.commit_months(spark, warehouse, entries + expired)
    return spark.createDataFrame(counts, COUNTS_SCHEMA)


def replace_stored_month(spark: SparkSession, warehouse: str, code: str, batch: DataFrame, month: str) -> bool:
    """Replace one stored month of a filing table with the batch rows dated in it.

    Only that month is written; an empty batch changes nothing. Returns whether it replaced.
    """
    first = dt.date.fromisoformat(month + "-01")
    fresh = batch.where(F.trunc(F.col(DATE), "month") == F.lit(first)).withColumn(MONTH, F.lit(first))
    if fresh.isEmpty():
        return False
    table = BY_CODE[code].table
    version = sinks.new_version_id()
    sinks.write_months(fresh, f"{warehouse}/{table}", version)
    sinks.commit_months(spark, warehouse, [(table, first, version)])
    return True


def expire_stored_months(spark: SparkSession, warehouse: str, cutoff: dt.date) -> int:
    """Drop stored months before ``cutoff`` from every table (recorded in the log); returns how many."""
    state = sinks.current_months(spark, warehouse)
    expired = [(t, m, None) for t, months in state.items() for m in months if m is not None and m < cutoff]
    if expired:
        sinks.commit_months(spark, warehouse, expired)
    return len(expired)


def stored_filing_table(
    spark: SparkSession, warehouse: str, code: str, keep_month: bool = False, state: dict | None = None
) -> DataFrame:
    """Current stored rows of a filing table, in its filing layout.

    With ``keep_month`` the ``period_month`` partition column is kept, so filters on it prune
    whole months. ``state`` (from ``sinks.current_months``) avoids re-reading the log.
    """
    df = sinks.read_current(spark, warehouse, BY_CODE[code].table, state)
    if df is None:
        raise ValueError(f"filing table {code} has not been loaded into {warehouse}")
    return df if keep_month else df.drop(MONTH)


def raw_filing_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The landed filing tables of a folder, keyed by table code."""
    from fundrisk.sources.tables import read_table

    return {t.code: read_table(spark, tables_dir, t.table) for t in FILING_TABLES}

