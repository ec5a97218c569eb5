"""The monthly run: refresh the filings, then compute and publish the nine score tables.

Each step is also its own entry point (see ``fundrisk.jobs``). Scores read the refreshed,
stored filing tables (each month's newest committed version), so they never see a half-written load.
A score that fails is reported and does not stop the others; sector and assignor
concentration are not published when their input has no rows.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundrisk.plans import refresh, reports, scores
from fundrisk.plans.refresh import DEFAULT_AS_OF
from fundrisk.sources import case_pages, sinks

log = logging.getLogger(__name__)

SCORE_TABLES = [
    "cash_protection", "short_term_liquidity", "long_term_exposure", "performance_adherence",
    "sector_concentration", "assignor_concentration", "subordination", "holder_retention",
    "administrator_sanctions",
]
SKIP_WHEN_EMPTY = {"sector_concentration": "II", "assignor_concentration": "I"}
# Score tables are independent, so they are published as concurrent Spark jobs.
CONCURRENT_SCORES = 4


def score_builders(spark: SparkSession, warehouse: str, pages: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """Builders of the nine score tables over the stored filing tables of ``warehouse``."""
    state = sinks.current_months(spark, warehouse)

    def t(code: str) -> DataFrame:
        return refresh.stored_filing_table(spark, warehouse, code, keep_month=True, state=state)

    return {
        "cash_protection": lambda: scores.cash_protection(t("I")),
        "short_term_liquidity": lambda: scores.short_term_liquidity(t("X_5")),
        "long_term_exposure": lambda: scores.long_term_exposure(t("V")),
        "performance_adherence": lambda: scores.performance_adherence(t("X_6")),
        "sector_concentration": lambda: scores.sector_concentration(t("II")),
        "assignor_concentration": lambda: scores.assignor_concentration(t("I")),
        "subordination": lambda: scores.subordination(t("IV"), t("X_2")),
        "holder_retention": lambda: scores.holder_retention(t("X_1")),
        "administrator_sanctions": lambda: scores.administrator_sanctions(
            t("I"), t("IV"), case_pages.sanction_counts_from_pages(pages)
        ),
    }


def _summary(spark: SparkSession, publish_dir: str, name: str) -> DataFrame:
    return sinks.read_published(spark, f"{publish_dir}/{name}").agg(
        F.lit(name).alias("score"),
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.min("period").alias("period_min"),
        F.max("period").alias("period_max"),
    )


def publish_one_score(spark: SparkSession, warehouse: str, pages: DataFrame, publish_dir: str, name: str) -> DataFrame:
    """Publish one score table from the stored months and return a summary row of every published table.

    An unknown name or a failing score raises an error and leaves all published tables as they were.
    """
    if name not in SCORE_TABLES:
        raise ValueError(f"unknown score {name!r}; expected one of {', '.join(SCORE_TABLES)}")
    sinks.publish_table(score_builders(spark, warehouse, pages)[name](), f"{publish_dir}/{name}")
    found = []
    for table in SCORE_TABLES:
        try:
            found.append(_summary(spark, publish_dir, table))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
    return reduce(DataFrame.unionByName, found)


def publish_scores(
    spark: SparkSession, warehouse: str, pages: DataFrame, publish_dir: str, names: Sequence[str] = SCORE_TABLES
) -> DataFrame:
    """Publish the named score tables under ``publish_dir`` and return one summary row per published table."""
    builders = score_builders(spark, warehouse, pages)
    state = sinks.current_months(spark, warehouse)

    def publish(name: str) -> DataFrame | None:
        code = SKIP_WHEN_EMPTY.get(name)
        try:
            if code is not None and refresh.stored_filing_table(spark, warehouse, code, state=state).isEmpty():
                return None
            sinks.publish_table(builders[name](), f"{publish_dir}/{name}")
        except Exception:
            log.exception("score %s failed", name)
            return None
        return _summary(spark, publish_dir, name)

    with ThreadPoolExecutor(max_workers=CONCURRENT_SCORES) as pool:
        results = [f.result() for f in [pool.submit(publish, n) for n in names]]
    summaries = [r for r in results if r is not None]
    out = spark.createDataFrame([], "score string, row_count bigint, period_min date, period_max date")
    for s in summaries:
        out = out.unionByName(s)
    return out


def monthly_risk_run(
    spark: SparkSession,
    raws: dict[str, DataFrame],
    manifest: DataFrame,
    pages: DataFrame,
    warehouse: str,
    publish_dir: str,
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """Refresh the filings into ``warehouse``, then publish the scores into ``publish_dir``."""
    refresh.refresh_filings(spark, raws, manifest, warehouse, as_of).collect()
    return publish_scores(spark, warehouse, pages, publish_dir)


REPORT_BUILDERS: dict[str, Callable[[Callable[[str], DataFrame]], DataFrame]] = {
    "market_risk_kpis": lambda s: reports.market_risk_kpis(s("cash_protection"), s("short_term_liquidity"), s("long_term_exposure")),
    "rank_by_cash": lambda s: reports.rank_by_cash(s("cash_protection")),
    "rank_by_liquidity": lambda s: reports.rank_by_liquidity(s("short_term_liquidity")),
    "rank_by_long_term": lambda s: reports.rank_by_long_term(s("long_term_exposure")),
    "cash_detail": lambda s: reports.cash_detail(s("cash_protection")),
    "quality_kpis": lambda s: reports.quality_kpis(s("performance_adherence"), s("sector_concentration")),
    "adherence_distribution": lambda s: reports.adherence_distribution(s("performance_adherence")),
    "sector_distribution": lambda s: reports.sector_distribution(s("sector_concentration")),
    "sector_detail": lambda s: reports.sector_detail(s("sector_concentration")),
    "adherence_detail": lambda s: reports.adherence_detail(s("performance_adherence")),
    "administrator_case_ranking": lambda s: reports.administrator_case_ranking(s("administrator_sanctions")),
    "administrator_exposure": lambda s: reports.administrator_exposure(s("administrator_sanctions")),
    "latest_holder_changes": lambda s: reports.latest_holder_changes(s("holder_retention")),
    "holder_change_ranking": lambda s: reports.holder_change_ranking(s("holder_retention")),
    "assignor_distribution": lambda s: reports.assignor_distribution(s("assignor_concentration")),
    "assignor_detail": lambda s: reports.assignor_detail(s("assignor_concentration")),
    "subordination_ranking": lambda s: reports.subordination_ranking(s("subordination")),
    "subordination_detail": lambda s: reports.subordination_detail(s("subordination")),
    "filter_values": lambda s: reports.filter_values({n: s(n) for n in SCORE_TABLES}),
    "single_value_flag": lambda s: reports.single_value_flag(s("long_term_exposure"), s("short_term_liquidity")),
    "join_calendar": lambda s: reports.join_calendar(s("holder_retention")),
}


def report_refresh(spark: SparkSession, publish_dir: str, report_dir: str) -> DataFrame:
    """Rebuild every report dataset from the published score tables; one row per dataset."""
    def score(name: str) -> DataFrame:
        return sinks.read_published(spark, f"{publish_dir}/{name}")

    def publish(name: str) -> DataFrame:
        sinks.publish_table(REPORT_BUILDERS[name](score), f"{report_dir}/{name}")
        return sinks.read_published(spark, f"{report_dir}/{name}").agg(
            F.lit(name).alias("dataset"), F.count(F.lit(1)).cast("bigint").alias("row_count")
        )

    with ThreadPoolExecutor(max_workers=CONCURRENT_SCORES) as pool:
        rows = [f.result() for f in [pool.submit(publish, n) for n in REPORT_BUILDERS]]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
