"""Report datasets: the queries behind the report's cards, charts, tables and selections.

Each function takes published score tables (as produced by ``plans.scores``) and returns the
rows one visual shows. Most group by fund name as filed, so funds sharing a name merge and a
NULL name is one group. Positions (``rank``) follow a total order and are computed with the
distributed global rank, never by collecting rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundrisk.functions.numbers import round9
from fundrisk.operators.ranking import global_rank
from fundrisk.operators.relational import cross_filter as _cross_filter
from fundrisk.operators.relational import one_row_per_key
from fundrisk.operators.windows import period_delta

MONEY = "decimal(19,4)"
CASH_VIEW_MIN_RATIO = 0.00001

# Month names of the report's date table (Portuguese, lower case), January first.
MONTH_NAMES = [
    "janeiro", "fevereiro", "março", "abril", "maio", "junho",
    "julho", "agosto", "setembro", "outubro", "novembro", "dezembro",
]


def _measures(table: str) -> list[Column]:
    """The measures of a detail table, for its groups and for its total row."""
    money = lambda c: F.sum(c).try_cast(MONEY)
    return {
        "cash_detail": [money("cash").alias("cash_sum"), money("total_assets").alias("assets_sum"), F.sum("cash_ratio").alias("ratio_sum")],
        "sector_detail": [(F.avg("top1_pct") / 100.0).alias("top_sector")],
        "adherence_detail": [
            F.sum("expected").alias("expected_sum"), F.sum("actual").alias("actual_sum"), (F.avg("score") / 100.0).alias("adherence"),
        ],
        "administrator_exposure": [F.count_distinct("fund_id").cast("bigint").alias("funds"), money("net_assets").alias("net_assets_sum")],
        "subordination_detail": [
            money("net_assets").alias("net_assets_sum"), F.sum("subordinated_value").alias("subordinated_sum"),
            (F.avg("subordination_pct") / 100.0).alias("subordination"),
        ],
    }[table]


def cash_report_view(cash: DataFrame) -> DataFrame:
    """Cash protection rows with a meaningful positive ratio."""
    return cash.where(F.col("cash_ratio") > CASH_VIEW_MIN_RATIO)


def _name_order(desc_col: str):
    """Largest first, then by name; rounded, so that sums equal but for their last bits are ties."""
    return [round9(F.col(desc_col)).desc_nulls_last(), F.col("fund_name").asc_nulls_last()]


def _rank_by_mean(df: DataFrame, ratio_col: str) -> DataFrame:
    means = (
        df.where(F.col(ratio_col).isNotNull())
        .groupBy("fund_name")
        .agg(F.avg(ratio_col).alias("mean_ratio"))
    )
    return global_rank(means, _name_order("mean_ratio")).select("fund_name", "mean_ratio", "rank")


def rank_by_cash(cash: DataFrame) -> DataFrame:
    """Fund names ranked by mean cash ratio over the report's cash rows."""
    return _rank_by_mean(cash_report_view(cash), "cash_ratio")


def rank_by_liquidity(liquidity: DataFrame) -> DataFrame:
    """Fund names ranked by mean short-term liquidity ratio."""
    return _rank_by_mean(liquidity, "liquidity_ratio")


def rank_by_long_term(long_term: DataFrame) -> DataFrame:
    """Fund names ranked by mean long-term exposure ratio."""
    return _rank_by_mean(long_term, "long_term_ratio")


def cash_detail(cash: DataFrame) -> DataFrame:
    """By name: summed cash, summed assets and the summed ratio, largest summed ratio first."""
    sums = cash_report_view(cash).groupBy("fund_name").agg(*_measures("cash_detail"))
    return global_rank(sums, _name_order("ratio_sum")).select("fund_name", "cash_sum", "assets_sum", "ratio_sum", "rank")


def market_risk_kpis(cash: DataFrame, liquidity: DataFrame, long_term: DataFrame) -> DataFrame:
    """One row: mean cash ratio, mean long-term ratio, mean and population spread of liquidity.

    Three global aggregates, each a partial aggregate, combined as scalar subqueries.
    """
    c = cash_report_view(cash).select(F.avg("cash_ratio")).scalar()
    lt = long_term.select(F.avg("long_term_ratio")).scalar()
    lq = liquidity.select(F.struct(F.avg("liquidity_ratio").alias("m"), F.stddev_pop("liquidity_ratio").alias("s"))).scalar()
    return cash.sparkSession.range(1).select(
        c.alias("mean_cash_ratio"), lt.alias("mean_long_term_ratio"),
        lq["m"].alias("mean_liquidity_ratio"), lq["s"].alias("liquidity_stddev"),
    )


def quality_kpis(adherence: DataFrame, sectors: DataFrame) -> DataFrame:
    """One row: mean adherence score and mean largest-sector percentage, both as fractions."""
    a = adherence.select(F.avg("score") / 100.0).scalar()
    s = sectors.select(F.avg("top1_pct") / 100.0).scalar()
    return adherence.sparkSession.range(1).select(a.alias("adherence"), s.alias("top_sector"))


def _band_counts(df: DataFrame) -> DataFrame:
    counts = df.groupBy("band").agg(F.count("fund_id").cast("bigint").alias("funds"))
    return global_rank(counts, [F.col("funds").desc(), F.col("band").asc_nulls_last()]).select("band", "funds", "rank")


def adherence_distribution(adherence: DataFrame) -> DataFrame:
    """Rows per performance band (rows, not distinct funds)."""
    return _band_counts(adherence)


def assignor_distribution(assignors: DataFrame) -> DataFrame:
    """Funds per assignor-diversification band."""
    return _band_counts(assignors)


def sector_distribution(sectors: DataFrame) -> DataFrame:
    """Funds per sector-diversification band, with the percentage of all rows."""
    total = sectors.select(F.count(F.lit(1))).scalar()
    counts = sectors.groupBy("band").agg(F.count(F.lit(1)).cast("bigint").alias("funds"))
    return counts.select("band", "funds", (100.0 * F.col("funds") / total).alias("pct"))


def sector_detail(sectors: DataFrame) -> DataFrame:
    """Mean largest-sector percentage (as a fraction) by fund name and band."""
    return sectors.groupBy("fund_name", "band").agg(*_measures("sector_detail"))


def adherence_detail(adherence: DataFrame) -> DataFrame:
    """By fund name and band: summed expected and actual performance and mean score, ranked by expected."""
    sums = adherence.groupBy("fund_name", "band").agg(*_measures("adherence_detail"))
    order = [round9(F.col("expected_sum")).asc_nulls_last(), F.col("fund_name").asc_nulls_last(), F.col("band").asc_nulls_last()]
    return global_rank(sums, order).select("fund_name", "band", "expected_sum", "actual_sum", "adherence", "rank")


def administrator_case_ranking(sanctions: DataFrame) -> DataFrame:
    """Administrator names ranked by mean case count over their fund rows."""
    means = sanctions.groupBy("admin_name").agg(F.avg("case_count").alias("mean_case_count"))
    order = [round9(F.col("mean_case_count")).desc_nulls_last(), F.col("admin_name").asc_nulls_last()]
    return global_rank(means, order).select("admin_name", "mean_case_count", "rank")


def administrator_exposure(sanctions: DataFrame) -> DataFrame:
    """Per administrator id and name: distinct funds and summed net assets, smallest first."""
    sums = sanctions.groupBy("admin_id", "admin_name").agg(*_measures("administrator_exposure"))
    order = [F.col("net_assets_sum").asc_nulls_last(), F.col("admin_id").asc_nulls_last(), F.col("admin_name").asc_nulls_last()]
    return global_rank(sums, order).select("admin_id", "admin_name", "funds", "net_assets_sum", "rank")


def _latest_period(df: DataFrame) -> DataFrame:
    return df.where(F.col("period") == df.select(F.max("period")).scalar())


def latest_holder_changes(holders: DataFrame) -> DataFrame:
    """Distinct holder figures of the latest period, largest change first."""
    rows = _latest_period(holders).select("fund_name", "previous_holders", "holders", "holder_change").distinct()
    order = [
        F.col("holder_change").desc_nulls_last(), F.col("fund_name").asc_nulls_last(), F.col("holders").asc_nulls_last(),
        F.col("previous_holders").asc_nulls_last(),
    ]
    return global_rank(rows, order).select("fund_name", "previous_holders", "holders", "holder_change", "rank")


def holder_change_ranking(holders: DataFrame) -> DataFrame:
    """Fund names ranked by summed holder change in the latest period."""
    sums = _latest_period(holders).groupBy("fund_name").agg(F.sum("holder_change").cast("bigint").alias("change_sum"))
    return global_rank(sums, _name_order("change_sum")).select("fund_name", "change_sum", "rank")


def assignor_detail(assignors: DataFrame) -> DataFrame:
    """Distinct (fund, largest-assignor percentage, band) rows."""
    return assignors.select("fund_id", "top1_pct", "band").distinct()


def subordination_ranking(subordination: DataFrame, liquidity: DataFrame | None = None, top_liquid: int | None = None) -> DataFrame:
    """Mean subordination (as a fraction) by name; optionally only among the most liquid names.

    With ``top_liquid = n`` only names ranked at most n by mean liquidity, plus names tied with
    the n-th, are kept (a semi join on the names, so no rows multiply).
    """
    means = (
        subordination.where(F.col("subordination_pct").isNotNull())
        .groupBy("fund_name")
        .agg((F.avg("subordination_pct") / 100.0).alias("subordination"))
    )
    if top_liquid is not None:
        ranked = rank_by_liquidity(liquidity)
        cut = ranked.where(F.col("rank") == top_liquid).select("mean_ratio").scalar()
        keep = ranked.where((F.col("rank") <= top_liquid) | (round9(F.col("mean_ratio")) == round9(cut))).select("fund_name")
        means = means.join(keep, means["fund_name"].eqNullSafe(keep["fund_name"]), "left_semi")
    return global_rank(means, _name_order("subordination")).select("fund_name", "subordination", "rank")


def subordination_detail(subordination: DataFrame) -> DataFrame:
    """By fund name: summed net assets and subordinated value, mean percentage as a fraction."""
    return subordination.groupBy("fund_name").agg(*_measures("subordination_detail"))


def report_totals(cash: DataFrame, sectors: DataFrame, adherence: DataFrame, sanctions: DataFrame, subordination: DataFrame) -> DataFrame:
    """The total row of each detail table, as one row per ``report_table`` and ``measure``.

    A total applies the measure to all rows at once, so a mean weighs every row alike and a fund
    with two administrators counts once. Without rows totals are NULL, and 0 for counts. Each
    table is one aggregate over one scan.
    """
    tables = {
        "cash_detail": cash_report_view(cash), "sector_detail": sectors, "adherence_detail": adherence,
        "administrator_exposure": sanctions, "subordination_detail": subordination,
    }
    parts = []
    for name, rows in tables.items():
        totals = rows.agg(*_measures(name))
        pairs = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("total")) for c in totals.columns]
        parts.append(totals.select(F.lit(name).alias("report_table"), F.inline(F.array(*pairs))))
    return reduce(DataFrame.unionByName, parts)


def filter_values(scores: dict[str, DataFrame]) -> DataFrame:
    """Distinct (fund id, fund name) pairs a selection can take, per score table."""
    parts = [df.select(F.lit(name).alias("score"), "fund_id", "fund_name") for name, df in scores.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def cross_filter(target: DataFrame, selection: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Target rows whose names are selected, each once; repeated target rows stay repeated."""
    return _cross_filter(target, selection, keys or ["fund_name"])


def single_value_flag(long_term: DataFrame, liquidity: DataFrame) -> DataFrame:
    """Per metric and name, the ratio when the name holds exactly one distinct value (NULL counts)."""
    rows = long_term.select(F.lit("long_term").alias("metric"), "fund_name", F.col("long_term_ratio").alias("ratio")).unionByName(
        liquidity.select(F.lit("liquidity").alias("metric"), "fund_name", F.col("liquidity_ratio").alias("ratio"))
    )
    groups = rows.groupBy("metric", "fund_name").agg(
        (F.count_distinct("ratio") + F.max(F.col("ratio").isNull().cast("int"))).alias("_values"),
        F.max("ratio").alias("_ratio"),
    )
    value = F.when(F.col("_values") == 1, F.col("_ratio"))
    high = F.coalesce(value >= 0.5, F.lit(False))
    arrow = F.when(high, F.lit(" ▲")).otherwise(F.lit(" ▼"))
    pct = F.concat(F.regexp_replace(F.format_string("%.2f", value * 100.0), r"\.", ","), F.lit("%"), arrow)
    label = F.when(F.col("metric") != "long_term", F.lit(None)).when(value.isNull(), arrow).otherwise(pct)
    return groups.select("metric", "fund_name", value.alias("value"), high.alias("high"), label.alias("label"))


def join_calendar(holders: DataFrame) -> DataFrame:
    """Every day of the covered years with date parts and the holder rows dated that day."""
    spark = holders.sparkSession
    bounds = holders.select(
        F.struct(F.make_date(F.year(F.min("period")), F.lit(1), F.lit(1)).alias("a"),
                 F.make_date(F.year(F.max("period")), F.lit(12), F.lit(31)).alias("b"))
    ).scalar()
    days = spark.range(1).select(F.explode(F.sequence(bounds["a"], bounds["b"])).alias("calendar_date"))
    counts = holders.groupBy(F.col("period").alias("calendar_date")).agg(F.count(F.lit(1)).alias("row_count"))
    month = F.month("calendar_date")
    names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    quarter = ((month + 2) / 3).cast("bigint")
    return days.join(counts, "calendar_date", "left").select(
        "calendar_date",
        F.year("calendar_date").cast("bigint").alias("year"),
        month.cast("bigint").alias("month_no"),
        F.element_at(names, month).alias("month_name"),
        quarter.alias("quarter_no"),
        F.concat(F.lit("Qtr "), quarter.cast("string")).alias("quarter"),
        F.dayofmonth("calendar_date").cast("bigint").alias("day"),
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
    )


def fund_monthly_panel(cash: DataFrame, liquidity: DataFrame, long_term: DataFrame, adherence: DataFrame, holders: DataFrame) -> DataFrame:
    """A (fund, month) panel of the monthly scores, built by one union and one aggregation."""
    cols = ["cash_ratio", "liquidity_ratio", "long_term_ratio", "adherence_score", "holder_change"]

    def part(df: DataFrame, src: str, target: str) -> DataFrame:
        return df.select("fund_id", "period", *[
            (F.col(src).cast("double") if c == target else F.lit(None).cast("double")).alias(c) for c in cols
        ])

    rows = (
        part(cash, "cash_ratio", "cash_ratio")
        .unionByName(part(liquidity, "liquidity_ratio", "liquidity_ratio"))
        .unionByName(part(long_term, "long_term_ratio", "long_term_ratio"))
        .unionByName(part(adherence, "score", "adherence_score"))
        .unionByName(part(holders, "holder_change", "holder_change"))
    )
    return rows.groupBy("fund_id", "period").agg(
        *[F.avg(c).alias(c) for c in cols[:4]], F.max("holder_change").cast("bigint").alias("holder_change")
    )


def fund_risk_profile(sanctions: DataFrame, sectors: DataFrame, assignors: DataFrame) -> DataFrame:
    """One row per fund joining its sanctions, sector and assignor concentration rows.

    For a fund with several rows in an input, its greatest row by name and then by the other
    columns (NULLs lowest) is used. Each input is reduced per fund with a partial aggregate and
    the three are combined with outer joins on one-row-per-fund tables.
    """
    s_cols = ["fund_name", "period", "admin_id", "admin_name", "net_assets", "case_count", "lookup_status"]
    c_cols = ["fund_name", "period", "hhi", "score", "score_100", "top1_share", "top3_share", "top1_pct", "band"]
    s = one_row_per_key(sanctions, ["fund_id"], s_cols, "s_")
    sec = one_row_per_key(sectors, ["fund_id"], c_cols, "sec_")
    asg = one_row_per_key(assignors, ["fund_id"], c_cols, "asg_")
    joined = s.join(sec, "fund_id", "full").join(asg, "fund_id", "full")
    return joined.select(
        "fund_id",
        F.coalesce("s_fund_name", "sec_fund_name", "asg_fund_name").alias("fund_name"),
        F.col("s_admin_id").alias("admin_id"),
        F.col("s_admin_name").alias("admin_name"),
        F.col("s_net_assets").alias("net_assets"),
        F.col("s_case_count").alias("case_count"),
        F.col("sec_hhi").alias("sector_hhi"),
        F.col("sec_band").alias("sector_band"),
        F.col("asg_hhi").alias("assignor_hhi"),
        F.col("asg_band").alias("assignor_band"),
    )


TREND_METRICS = ["cash_ratio", "liquidity_ratio", "long_term_ratio", "adherence_score"]


def fund_score_trends(panel: DataFrame) -> DataFrame:
    """Month-over-month change of each fund's panel scores.

    For every (fund, period) of the monthly panel: each score's value in the fund's nearest
    earlier period of the panel (``prev_<score>``) and the change (``<score>_change``); NULL on a
    fund's first period or when either value is missing. One window per fund, after the panel's
    aggregation, so the data is already one row per fund and period.
    """
    out = panel.select("fund_id", "period", *TREND_METRICS)
    for m in TREND_METRICS:
        out = period_delta(out, ["fund_id"], "period", m, f"prev_{m}", f"{m}_change")
    return out.select(
        "fund_id", "period", *[c for m in TREND_METRICS for c in (m, f"prev_{m}", f"{m}_change")]
    )
