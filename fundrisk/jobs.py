"""Entry points: one function per job, each taking a session and the folder of landed tables.

The folder holds one Parquet table per input (``filing_tab_i`` ... ``filing_tab_x6``,
``archive_manifest``, ``case_pages``, ``invoices``, ``payers``). Filing tables are used as the
monthly refresh loads them, with the refresh window ending at the newest archive available on
``as_of``. Jobs that write results put them under the folder given by the session's
``spark.checkpoint.dir`` setting (the shared folder of the cluster).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundrisk.plans import alert_backtest as backtest
from fundrisk.plans import default_risk, double_sales, filing_analysis, maintenance, monthly_run, payer_repair, payments, peer_standing, refresh, related_parties, reports, scores, screening, selection
from fundrisk.plans import score_history as history_plan
from fundrisk.plans.refresh import DEFAULT_AS_OF
from fundrisk.session import run_dir
from fundrisk.sources import case_pages, csv_files
from fundrisk.sources.filings import BY_CODE
from fundrisk.sources.manifest import latest_available_period as _latest_available_period
from fundrisk.sources.tables import read_table


def _manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "archive_manifest")


def loaded(spark: SparkSession, tables_dir: str, code: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One filing table as the monthly refresh loads it (typed, filled, window rows only)."""
    raw = read_table(spark, tables_dir, BY_CODE[code].table)
    return refresh.loaded_rows(raw, _manifest(spark, tables_dir), as_of)


# Load layer -------------------------------------------------------------------------------


def latest_available_period(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Newest month with a landed archive among the as-of month and the 11 before it."""
    return _latest_available_period(_manifest(spark, tables_dir), as_of)


def filing_rejects(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Landed rows of window members that the refresh refuses, with the reason."""
    raws = refresh.raw_filing_tables(spark, tables_dir)
    return refresh.all_rejects(raws, _manifest(spark, tables_dir), as_of)


def filing_load_counts(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Rows loaded and refused per filing table and window month, without writing."""
    raws = refresh.raw_filing_tables(spark, tables_dir)
    return refresh.refresh_counts(raws, _manifest(spark, tables_dir), as_of)


# Scores ------------------------------------------------------------------------------------


def cash_protection(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Cash over total assets of every loaded table I row, clipped to [0, 1]."""
    return scores.cash_protection(loaded(spark, tables_dir, "I", as_of))


def short_term_liquidity(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Share of the seven liquidity buckets that turns to cash within 90 days, per loaded row."""
    return scores.short_term_liquidity(loaded(spark, tables_dir, "X_5", as_of))


def long_term_exposure(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Receivables maturing after 180 days over the reported receivables total, per loaded row."""
    return scores.long_term_exposure(loaded(spark, tables_dir, "V", as_of))


def performance_adherence(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Distance of actual from expected performance per class row, as a 0-100 score and a band."""
    return scores.performance_adherence(loaded(spark, tables_dir, "X_6", as_of))


def sector_concentration(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """HHI, diversification score, top shares and band of each fund's sectors in the latest period."""
    return scores.sector_concentration(loaded(spark, tables_dir, "II", as_of))


def assignor_concentration(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The same concentration over each fund's listed assignor percentages in the latest period."""
    return scores.assignor_concentration(loaded(spark, tables_dir, "I", as_of))


def subordination(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Subordinated and mezzanine unit value as a percentage of net assets, per fund and period."""
    return scores.subordination(loaded(spark, tables_dir, "IV", as_of), loaded(spark, tables_dir, "X_2", as_of))


def holder_retention(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Unit holders per fund and period, the previous reported total and the change."""
    return scores.holder_retention(loaded(spark, tables_dir, "X_1", as_of))


def sector_exposures(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Long table of every loaded row's positive leaf-sector values with shares per fund-period."""
    return scores.sector_exposures(loaded(spark, tables_dir, "II", as_of))


def sanction_counts_from_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sanction-case count and lookup status per administrator from its latest saved page."""
    return case_pages.sanction_counts_from_pages(read_table(spark, tables_dir, "case_pages"))


def administrators_to_look_up(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Distinct administrators of latest-period funds that also filed table IV."""
    return scores.administrators_to_look_up(loaded(spark, tables_dir, "I", as_of), loaded(spark, tables_dir, "IV", as_of))


def administrator_sanctions(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Latest-period funds with administrator, net assets and the administrator's case count."""
    return scores.administrator_sanctions(
        loaded(spark, tables_dir, "I", as_of),
        loaded(spark, tables_dir, "IV", as_of),
        sanction_counts_from_pages(spark, tables_dir),
    )


# Receivables screening ---------------------------------------------------------------------


def _receivables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "invoices"), read_table(spark, tables_dir, "payers")


def payer_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per normalised payer id from its last line, indicators parsed."""
    return screening.payer_master(read_table(spark, tables_dir, "payers"))


def enriched_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every invoice row with its payer's indicators and whether the payer was found."""
    invoices, payers = _receivables(spark, tables_dir)
    return screening.enriched_invoices(invoices, screening.payer_master(payers))


def assignor_screening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every assignor's portfolio totals, payer means, score, hard alert, verdict and rank."""
    return screening.assignor_screening(*_receivables(spark, tables_dir))


def screen_uploads(spark: SparkSession, invoice_files: Sequence[str], payer_file: str) -> DataFrame:
    """The assignor screening of uploaded CSV files, with the limits each assignor breaks; columns may come in any order."""
    invoices = csv_files.read_receivables_csv(spark, invoice_files)
    payers = csv_files.read_receivables_csv(spark, [payer_file], csv_files.PAYER_COLUMNS)
    return screening.with_breaches(screening.assignor_screening(invoices, payers.withColumn("line_no", F.monotonically_increasing_id())))


def ranking_by_verdict(spark: SparkSession, tables_dir: str, wanted: str = screening.BUY) -> DataFrame:
    """The assignor ranking for one verdict, keeping overall positions."""
    return screening.ranking_by_verdict(assignor_screening(spark, tables_dir), wanted)


def verdict_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assignors per verdict, zeros included, and the total."""
    return screening.verdict_summary(assignor_screening(spark, tables_dir))


def assignor_kpi_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline payer indicators of each assignor with traffic-light bands."""
    return screening.assignor_kpi_bands(assignor_screening(spark, tables_dir))


def payer_liquidity_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First eight matched payers of each assignor with one-month liquidity bands."""
    return screening.payer_liquidity_bands(*_receivables(spark, tables_dir))


def payer_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First 24 payers of each assignor, each scored and judged alone."""
    return screening.payer_verdicts(*_receivables(spark, tables_dir))


def invoice_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First 100 invoices of each assignor with days from due date to payment and a status."""
    return screening.invoice_delay(read_table(spark, tables_dir, "invoices"))


def rescore_by_state(spark: SparkSession, tables_dir: str, state: str = "SP") -> DataFrame:
    """Each assignor rescored over its payers of one state; the portfolio total stays whole."""
    return screening.rescore_by_state(*_receivables(spark, tables_dir), state)


def state_screening_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every assignor rescored for every payer state it sells into."""
    return screening.state_screening_matrix(*_receivables(spark, tables_dir))


def assignor_vs_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each assignor against the market mean on six normalised payer dimensions."""
    return screening.assignor_vs_market(*_receivables(spark, tables_dir))


def approx_payer_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct payers per assignor (HyperLogLog++), with exact invoice counts."""
    return screening.approx_payer_reach(read_table(spark, tables_dir, "invoices"))


def assignor_payer_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HHI and top shares of each assignor's invoice value across its payers."""
    return screening.assignor_payer_concentration(read_table(spark, tables_dir, "invoices"))


def overdue_aging(spark: SparkSession, tables_dir: str, as_of: str = "2026-06-30") -> DataFrame:
    """Open invoices of each assignor by days past due at an as-of date."""
    return screening.overdue_aging(read_table(spark, tables_dir, "invoices"), as_of)


def collection_curves(spark: SparkSession, tables_dir: str, as_of: str = "2026-06-30") -> DataFrame:
    """How much of each assignor's monthly invoices was collected by 0 to 90 days after the due date."""
    return payments.collection_curves(read_table(spark, tables_dir, "invoices"), as_of)


def payer_indicators_from_invoices(spark: SparkSession, tables_dir: str, as_of: str = "2026-06-30") -> DataFrame:
    """Payment indicators of every payer from the invoice history, also where the payer file lacks it."""
    return payments.payer_indicators_from_invoices(read_table(spark, tables_dir, "invoices"), read_table(spark, tables_dir, "payers"), as_of)


def time_to_payment(spark: SparkSession, tables_dir: str, as_of: str = "2026-06-30") -> DataFrame:
    """How long each assignor's invoices take to be paid, open ones counted for as long as they were seen."""
    return payments.time_to_payment(read_table(spark, tables_dir, "invoices"), as_of)


def roll_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How unpaid invoices of each assignor move between ages from month end to month end."""
    return payments.roll_rates(read_table(spark, tables_dir, "invoices"))


def related_assignors(spark: SparkSession, tables_dir: str, min_overlap: float = 0.2) -> DataFrame:
    """Groups of assignors that live off the same payers, with each group's largest payer."""
    return related_parties.related_assignors(read_table(spark, tables_dir, "invoices"), min_overlap)


def default_prediction(spark: SparkSession, tables_dir: str, as_of: str = "2026-06-30") -> DataFrame:
    """The chance that each invoice stays unpaid, learned from invoices that ended earlier."""
    return default_risk.default_prediction(*_receivables(spark, tables_dir), as_of)


def payer_id_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice payer ids without a payer line, and the payers one typing error away."""
    return payer_repair.payer_id_repair(*_receivables(spark, tables_dir))


def screening_page_by_state(spark: SparkSession, tables_dir: str, state: str = "SP") -> DataFrame:
    """The screening page of every assignor with one payer state selected."""
    return screening.screening_page_by_state(*_receivables(spark, tables_dir), state)


def alert_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whom the hard alert would have flagged at past month ends, and what stayed unpaid a month later."""
    return backtest.alert_backtest(read_table(spark, tables_dir, "invoices"))


def double_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of invoices that look like one receivable sold by two assignors."""
    return double_sales.double_assignments(read_table(spark, tables_dir, "invoices"))


# Filing analysis ---------------------------------------------------------------------------


def credit_loss_coverage(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Defaulted receivables of each fund and month against guarantees and subordinated units."""
    tables = [loaded(spark, tables_dir, code, as_of) for code in ("I", "V", "VII", "X_7")]
    return filing_analysis.credit_loss_coverage(*tables, subordination(spark, tables_dir, as_of))


def class_return_record(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Compounded return, volatility, worst month and deepest fall of every unit class."""
    return filing_analysis.class_return_record(loaded(spark, tables_dir, "X_3", as_of))


def filing_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every filed figure that a late refiling changed, over all landed members of all tables."""
    return filing_analysis.filing_restatements({code: read_table(spark, tables_dir, t.table) for code, t in BY_CODE.items()})


# Report datasets ---------------------------------------------------------------------------


def cash_report_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cash protection rows with a meaningful positive ratio, as the report shows them."""
    return reports.cash_report_view(cash_protection(spark, tables_dir))


def rank_by_cash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fund names ranked by mean cash ratio."""
    return reports.rank_by_cash(cash_protection(spark, tables_dir))


def rank_by_liquidity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fund names ranked by mean short-term liquidity ratio."""
    return reports.rank_by_liquidity(short_term_liquidity(spark, tables_dir))


def rank_by_long_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fund names ranked by mean long-term exposure ratio."""
    return reports.rank_by_long_term(long_term_exposure(spark, tables_dir))


def cash_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """By fund name: summed cash, assets and ratios, ranked by the summed ratio."""
    return reports.cash_detail(cash_protection(spark, tables_dir))


def market_risk_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline cards: mean cash and long-term ratios, mean and spread of liquidity."""
    return reports.market_risk_kpis(
        cash_protection(spark, tables_dir), short_term_liquidity(spark, tables_dir), long_term_exposure(spark, tables_dir)
    )


def quality_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards: mean adherence score and mean largest-sector percentage, as fractions."""
    return reports.quality_kpis(performance_adherence(spark, tables_dir), sector_concentration(spark, tables_dir))


def adherence_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adherence rows per performance band, ranked."""
    return reports.adherence_distribution(performance_adherence(spark, tables_dir))


def assignor_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funds per assignor-diversification band, ranked."""
    return reports.assignor_distribution(assignor_concentration(spark, tables_dir))


def sector_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funds per sector-diversification band with the percentage of all."""
    return reports.sector_distribution(sector_concentration(spark, tables_dir))


def sector_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean largest-sector percentage by fund name and band."""
    return reports.sector_detail(sector_concentration(spark, tables_dir))


def adherence_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed expected and actual performance and mean score by fund name and band."""
    return reports.adherence_detail(performance_adherence(spark, tables_dir))


def administrator_case_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Administrators ranked by mean sanction-case count over their funds."""
    return reports.administrator_case_ranking(administrator_sanctions(spark, tables_dir))


def administrator_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per administrator: distinct funds and summed net assets, ranked ascending."""
    return reports.administrator_exposure(administrator_sanctions(spark, tables_dir))


def latest_holder_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-period holder changes per fund name, largest first."""
    return reports.latest_holder_changes(holder_retention(spark, tables_dir))


def holder_change_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fund names ranked by summed holder change in the latest period."""
    return reports.holder_change_ranking(holder_retention(spark, tables_dir))


def assignor_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fund's largest-assignor percentage and band."""
    return reports.assignor_detail(assignor_concentration(spark, tables_dir))


def subordination_ranking(spark: SparkSession, tables_dir: str, top_liquid: int | None = None) -> DataFrame:
    """Fund names ranked by mean subordination, optionally only the most liquid names."""
    liquidity = short_term_liquidity(spark, tables_dir) if top_liquid is not None else None
    return reports.subordination_ranking(subordination(spark, tables_dir), liquidity, top_liquid)


def subordination_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """By fund name: summed net assets, subordinated value and mean percentage."""
    return reports.subordination_detail(subordination(spark, tables_dir))


SCORE_JOBS = {
    "cash_protection": cash_protection,
    "short_term_liquidity": short_term_liquidity,
    "long_term_exposure": long_term_exposure,
    "performance_adherence": performance_adherence,
    "sector_concentration": sector_concentration,
    "assignor_concentration": assignor_concentration,
    "subordination": subordination,
    "holder_retention": holder_retention,
    "administrator_sanctions": administrator_sanctions,
}


def filter_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (fund id, fund name) pairs a report selection can take, per score table."""
    return reports.filter_values({name: job(spark, tables_dir) for name, job in SCORE_JOBS.items()})


def cross_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Liquidity rows of the fund names whose performance is off target."""
    selection = performance_adherence(spark, tables_dir).where("band = 'Fora do esperado'")
    return reports.cross_filter(short_term_liquidity(spark, tables_dir), selection)


def report_selection(
    spark: SparkSession, tables_dir: str, score: str = "sector_concentration", condition: str = "band = 'Baixa Diversificação'"
) -> DataFrame:
    """Rows that each fund keeps in every score table after a selection in one of them."""
    tables = {name: job(spark, tables_dir) for name, job in SCORE_JOBS.items()}
    kept = selection.carry_selection(tables, selection.SCORE_LINKS, score, condition)
    rows = [df.select(F.lit(name).alias("score"), "fund_id", "fund_name") for name, df in kept.items()]
    return reduce(DataFrame.unionByName, rows).groupBy("score", "fund_id", "fund_name").agg(F.count("*").alias("row_count"))


def report_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total rows of the report's five detail tables, measured over all rows at once."""
    return reports.report_totals(
        cash_protection(spark, tables_dir), sector_concentration(spark, tables_dir), performance_adherence(spark, tables_dir),
        administrator_sanctions(spark, tables_dir), subordination(spark, tables_dir),
    )


def single_value_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per metric and name, the ratio when it is single-valued, flagged high at 0.5, with a label."""
    return reports.single_value_flag(long_term_exposure(spark, tables_dir), short_term_liquidity(spark, tables_dir))


def join_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report's date table over the holder-retention years with per-day row counts."""
    return reports.join_calendar(holder_retention(spark, tables_dir))


def fund_monthly_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A (fund, month) panel of the monthly scores side by side."""
    return reports.fund_monthly_panel(
        cash_protection(spark, tables_dir), short_term_liquidity(spark, tables_dir), long_term_exposure(spark, tables_dir),
        performance_adherence(spark, tables_dir), holder_retention(spark, tables_dir),
    )


def fund_peer_standing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The percentile of each fund's monthly ratios among all funds and months so far."""
    return peer_standing.fund_peer_standing(peer_standing.metric_values(fund_monthly_panel(spark, tables_dir)))


def fund_score_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month change of each fund's cash, liquidity, long-term and adherence scores."""
    return reports.fund_score_trends(fund_monthly_panel(spark, tables_dir))


def fund_risk_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per latest-period fund joining sanctions with sector and assignor concentration."""
    return reports.fund_risk_profile(
        administrator_sanctions(spark, tables_dir), sector_concentration(spark, tables_dir), assignor_concentration(spark, tables_dir)
    )


# Jobs that write ---------------------------------------------------------------------------


def monthly_filing_refresh(
    spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, warehouse: str | None = None
) -> DataFrame:
    """Run the monthly refresh and return the counts.

    An existing ``warehouse`` gets the landed months in place of its own and loses expired ones;
    without one, a new warehouse is made under the shared folder.
    """
    warehouse = warehouse or run_dir(spark, "warehouse")
    counts = refresh.refresh_filings(spark, refresh.raw_filing_tables(spark, tables_dir), _manifest(spark, tables_dir), warehouse, as_of)
    return counts


def replace_period(spark: SparkSession, tables_dir: str, month: str = "2026-05", as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Table IV with May 2026 replaced by the late refilings of May found in June's member."""
    from fundrisk.sources.filings import MEMBER, type_filing_rows

    target = loaded(spark, tables_dir, "IV", as_of)
    raw = read_table(spark, tables_dir, "filing_tab_iv")
    batch = type_filing_rows(raw.where(raw[MEMBER] == "inf_mensal_fidc_tab_IV_202606.csv"))
    return maintenance.replace_period(target, batch, month)


def expire_old_periods(spark: SparkSession, tables_dir: str, anchor_month: str = "2026-06") -> DataFrame:
    """Table X_5 rows as filed, minus those dated before the 12-month window."""
    return maintenance.expire_old_periods(read_table(spark, tables_dir, "filing_tab_x5"), anchor_month)


def publish_score(spark: SparkSession, tables_dir: str, name: str, base: str) -> DataFrame:
    """Publish one score table anew from the months stored under ``base`` and summarise all published there.

    ``base`` is the folder of earlier :func:`monthly_risk_run` calls; the other score tables stay as they are.
    """
    pages = read_table(spark, tables_dir, "case_pages")
    return monthly_run.publish_one_score(spark, f"{base}/warehouse", pages, f"{base}/scores", name)


def monthly_risk_run(
    spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, base: str | None = None
) -> DataFrame:
    """Refresh the filings and publish the nine score tables.

    ``base`` holds the stored months and published scores of earlier runs, which this run
    replaces; without it, a new folder is made under the shared folder.
    """
    base = base or run_dir(spark, "monthly-run")
    return monthly_run.monthly_risk_run(
        spark, refresh.raw_filing_tables(spark, tables_dir), _manifest(spark, tables_dir),
        read_table(spark, tables_dir, "case_pages"), f"{base}/warehouse", f"{base}/scores", as_of,
    )


def score_history(
    spark: SparkSession, tables_dir: str, first: str = "2025-07", last: str = "2026-06", warehouse: str | None = None
) -> DataFrame:
    """Each fund's nine scores as the monthly refreshes from ``first`` to ``last`` saw them.

    An existing ``warehouse`` keeps the history of other months; give ``first`` and ``last`` the same month to add
    one refresh. Without a warehouse, a new one is made under the shared folder.
    """
    start, end = (dt.date.fromisoformat(f"{month}-01") for month in (first, last))
    filings = refresh.raw_filing_tables(spark, tables_dir)
    history = history_plan.scores_by_refresh(filings, sanction_counts_from_pages(spark, tables_dir), start, end)
    return history_plan.store_history(spark, history, warehouse or run_dir(spark, "score-history"), start, end)


def report_refresh(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Publish the scores, then rebuild every report dataset from the published tables."""
    base = run_dir(spark, "report-refresh")
    monthly_run.monthly_risk_run(
        spark, refresh.raw_filing_tables(spark, tables_dir), _manifest(spark, tables_dir),
        read_table(spark, tables_dir, "case_pages"), f"{base}/warehouse", f"{base}/scores", as_of,
    ).collect()
    return monthly_run.report_refresh(spark, f"{base}/scores", f"{base}/reports")


# Streaming ---------------------------------------------------------------------------------


def _stream_source(tables_dir: str, name: str) -> str:
    """A glob naming the table's Parquet file or folder, as file streams take folders or globs."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def incremental_filing_ingest(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Table I loaded by the streaming ingest, after everything landed has been processed."""
    from fundrisk.streaming import filings_stream

    schema = read_table(spark, tables_dir, "filing_tab_i").schema
    out = run_dir(spark, "filing-stream")
    return filings_stream.run_filing_ingest(
        spark, _stream_source(tables_dir, "filing_tab_i"), schema, "I", _manifest(spark, tables_dir), out, as_of
    )


def streaming_assignor_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-assignor totals kept by the streaming portfolio, after all invoices have arrived."""
    from fundrisk.streaming import portfolio_stream

    schema = read_table(spark, tables_dir, "invoices").schema
    out = run_dir(spark, "portfolio-stream")
    return portfolio_stream.run_portfolio_stream(spark, _stream_source(tables_dir, "invoices"), schema, out)


def overdue_alerts(spark: SparkSession, tables_dir: str, as_of: str = "2026-06-30") -> DataFrame:
    """Alerts on invoices that became 6 and 16 days overdue, after all invoices have arrived in the stream."""
    from fundrisk.streaming import overdue_alerts as alerts

    schema = read_table(spark, tables_dir, "invoices").schema
    return alerts.run_overdue_alerts(spark, _stream_source(tables_dir, "invoices"), schema, run_dir(spark, "overdue-alerts"), as_of)
