"""The nine fund risk scores.

Every score takes loaded filing tables (see ``plans.refresh``) and returns a DataFrame that
starts with ``fund_id``, ``fund_name`` and ``period``:

* ``cash_protection``       cash over total assets, clipped to [0, 1]
* ``short_term_liquidity``  share of the liquidity buckets turning to cash within 90 days
* ``long_term_exposure``    receivables maturing after 180 days over the reported total
* ``performance_adherence`` distance of actual from expected performance, as 0-100 and a band
* ``sector_concentration``  HHI of sector exposures in the latest period, with top shares
* ``assignor_concentration`` the same over the listed assignor percentages
* ``subordination``         subordinated and mezzanine unit value over net assets
* ``holder_retention``      unit holders per period, the previous reported total and the change
* ``administrator_sanctions`` each latest-period fund with its administrator's case count

The four per-filing scores are single projections (no shuffle). The concentration scores scan
only the table-wide latest period, found by a scalar subquery.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundrisk.functions.bands import classify_bands
from fundrisk.functions.numbers import bounded_ratio, clip, ratio, tolerance_score
from fundrisk.functions.text import ilike_any
from fundrisk.operators.concentration import concentration, unpivot_positive
from fundrisk.operators.relational import lookup_with_default, sum_product
from fundrisk.operators.windows import period_delta, share_of_group
from fundrisk.sources.filings import DATE, FUND, MONTH, NAME, assignor_columns, sector_leaf_columns

MONEY = "decimal(19,4)"

ADHERENCE_BANDS = [(">=", 80.0, "Muito aderente"), (">=", 60.0, "Aderente"), (">=", 40.0, "Atenção")]
ADHERENCE_DEFAULT = "Fora do esperado"
DIVERSIFICATION_BANDS = [(">=", 8.0, "Alta Diversificação"), (">=", 5.0, "Média Diversificação")]
DIVERSIFICATION_DEFAULT = "Baixa Diversificação"
PROTECTIVE_CLASSES = ["subordinada", "mezanino"]

LIQUIDITY_SHORT = ["TAB_X_VL_LIQUIDEZ_0", "TAB_X_VL_LIQUIDEZ_30", "TAB_X_VL_LIQUIDEZ_60", "TAB_X_VL_LIQUIDEZ_90"]
LIQUIDITY_ALL = LIQUIDITY_SHORT + ["TAB_X_VL_LIQUIDEZ_180", "TAB_X_VL_LIQUIDEZ_360", "TAB_X_VL_LIQUIDEZ_MAIOR_360"]
MATURITY_LONG = [
    "TAB_V_A7_VL_PRAZO_VENC_360",
    "TAB_V_A8_VL_PRAZO_VENC_720",
    "TAB_V_A9_VL_PRAZO_VENC_1080",
    "TAB_V_A10_VL_PRAZO_VENC_MAIOR_1080",
]


def _ids() -> list:
    return [F.col(FUND).alias("fund_id"), F.col(NAME).alias("fund_name"), F.col(DATE).alias("period")]


def _sum(cols: list[str]):
    """Row-wise sum of bucket columns, missing counting as 0; NULL if it overflows the money type."""
    total = F.coalesce(F.col(cols[0]), F.lit(0))
    for c in cols[1:]:
        total = total + F.coalesce(F.col(c), F.lit(0))
    return total.try_cast(MONEY)


def cash_protection(tab_i: DataFrame) -> DataFrame:
    """Cash over total assets per filing row; zero or missing assets give NULL assets and ratio."""
    assets = F.when(F.col("TAB_I_VL_ATIVO") != 0, F.col("TAB_I_VL_ATIVO"))
    cash = F.coalesce(F.col("TAB_I1_VL_DISP"), F.lit(0)).cast(MONEY)
    return tab_i.select(
        *_ids(),
        cash.alias("cash"),
        assets.cast(MONEY).alias("total_assets"),
        bounded_ratio(cash, assets).alias("cash_ratio"),
    )


def short_term_liquidity(tab_x5: DataFrame) -> DataFrame:
    """Buckets up to 90 days over all seven buckets, when that total is positive."""
    short = _sum(LIQUIDITY_SHORT)
    total = _sum(LIQUIDITY_ALL)
    return tab_x5.select(
        *_ids(),
        short.alias("short_term_value"),
        total.alias("total_value"),
        bounded_ratio(short, total, guard="positive").alias("liquidity_ratio"),
    )


def long_term_exposure(tab_v: DataFrame) -> DataFrame:
    """Buckets beyond 180 days over the reported receivables total (0 gives NULL)."""
    total = F.when(F.col("TAB_V_A_VL_DIRCRED_PRAZO") != 0, F.col("TAB_V_A_VL_DIRCRED_PRAZO")).cast(MONEY)
    long = _sum(MATURITY_LONG)
    return tab_v.select(
        *_ids(),
        total.alias("total_receivables"),
        long.alias("long_term_value"),
        bounded_ratio(long, total).alias("long_term_ratio"),
    )


def performance_adherence(tab_x6: DataFrame, good: float = 5.0, bad: float = 20.0) -> DataFrame:
    """Score 100 at a deviation of ``good`` points or less, falling linearly to 0 at ``bad``.

    Beating the expected performance counts like missing it. Rows with a missing value are
    dropped (after the load's null fill there are none).
    """
    expected = F.col("TAB_X_PR_DESEMP_ESPERADO").cast("double")
    actual = F.col("TAB_X_PR_DESEMP_REAL").cast("double")
    deviation = F.abs(actual - expected)
    score = tolerance_score(actual, expected, good, bad)
    out = tab_x6.where(expected.isNotNull() & actual.isNotNull()).select(
        *_ids(),
        expected.alias("expected"),
        actual.alias("actual"),
        deviation.alias("deviation"),
        score.alias("score"),
    )
    return out.withColumn("band", classify_bands(F.col("score"), ADHERENCE_BANDS, ADHERENCE_DEFAULT))


def latest_snapshot(df: DataFrame, period_col: str = DATE) -> DataFrame:
    """Rows of the table-wide latest period (not each fund's latest).

    On a stored table partitioned by month the newest month is selected first, a scalar on
    the partition column that prunes every other month's files; the latest date is then found
    inside it (a loaded row's date always lies in its partition's month).
    """
    if MONTH in df.columns:
        df = df.where(F.col(MONTH) == df.select(F.max(MONTH)).scalar())
    return df.where(F.col(period_col) == df.select(F.max(period_col)).scalar())


def concentration_score(latest: DataFrame, columns: list[str], keys: Sequence[str] = ("fund_id",)) -> DataFrame:
    """Concentration over the positive ``columns`` of each fund; with ``fund_id`` and ``period`` as keys, of each period apart."""
    entries = unpivot_positive(latest, [FUND, NAME, DATE], columns)
    conc = concentration(
        entries.select(F.col(FUND).alias("fund_id"), F.col(NAME).alias("fund_name"), F.col(DATE).alias("period"), "value"),
        group=keys,
        subgroup=[c for c in ("fund_name", "period") if c not in keys],
    ).where(F.col("fund_name").isNotNull())
    score = clip((F.lit(1.0) - F.col("hhi")) * 10.0, 0.0, 10.0)
    return (
        conc.withColumn("score", score)
        .select(
            "fund_id",
            "fund_name",
            "period",
            "hhi",
            "score",
            (F.col("score") * 10.0).alias("score_100"),
            "top1_share",
            "top3_share",
            (F.col("top1_share") * 100.0).alias("top1_pct"),
            classify_bands(F.col("score"), DIVERSIFICATION_BANDS, DIVERSIFICATION_DEFAULT).alias("band"),
        )
    )


def sector_concentration(tab_ii: DataFrame) -> DataFrame:
    """Concentration over the positive leaf sectors of each fund in the latest period."""
    return concentration_score(latest_snapshot(tab_ii), sector_leaf_columns(tab_ii.columns))


def assignor_concentration(tab_i: DataFrame) -> DataFrame:
    """Concentration over the positive listed assignor percentages, rescaled to the listed total."""
    return concentration_score(latest_snapshot(tab_i), assignor_columns(tab_i.columns))


def subordination(tab_iv: DataFrame, tab_x2: DataFrame) -> DataFrame:
    """Subordinated and mezzanine unit value as a percentage of net assets.

    Every table IV row pairs with every protective X_2 row of its fund and period. Instead of
    materialising the pairs, X_2 is pre-aggregated per fund and period and table IV per
    distinct output key, so the sum over pairs is count(IV rows) x sum(X_2 values).
    """
    protective = sum_product(
        tab_x2.where(ilike_any("TAB_X_CLASSE_SERIE", PROTECTIVE_CLASSES)), [FUND, DATE], "TAB_X_QT_COTA", "TAB_X_VL_COTA", "_value"
    )
    iv = tab_iv.groupBy(FUND, NAME, DATE, "TAB_IV_A_VL_PL").agg(F.count(F.lit(1)).alias("_n"))
    joined = iv.join(protective, [FUND, DATE])
    value = F.col("_n") * F.col("_value")
    return joined.select(
        F.col(FUND).alias("fund_id"),
        F.col(NAME).alias("fund_name"),
        F.col(DATE).alias("period"),
        F.col("TAB_IV_A_VL_PL").cast(MONEY).alias("net_assets"),
        value.alias("subordinated_value"),
        (F.lit(100.0) * ratio(value, F.col("TAB_IV_A_VL_PL"))).alias("subordination_pct"),
    )


def holder_retention(tab_x1: DataFrame) -> DataFrame:
    """Holders summed per fund and period, then the previous reported total and the change.

    The fund's name is its name in its latest period (the greatest if several).
    """
    per_period = tab_x1.groupBy(FUND, DATE).agg(
        F.sum(F.coalesce(F.col("TAB_X_NR_COTST"), F.lit(0))).cast("bigint").alias("holders"),
        F.max(NAME).alias("_name"),
    )
    by_fund = Window.partitionBy(FUND)
    deltas = period_delta(per_period, [FUND], DATE, "holders", "previous_holders", "holder_change")
    return deltas.select(
        F.col(FUND).alias("fund_id"),
        F.max(F.struct(DATE, "_name")).over(by_fund)["_name"].alias("fund_name"),
        F.col(DATE).alias("period"),
        "holders",
        F.col("previous_holders").cast("bigint").alias("previous_holders"),
        F.col("holder_change").cast("bigint").alias("holder_change"),
    )


def administrators_to_look_up(tab_i: DataFrame, tab_iv: DataFrame) -> DataFrame:
    """Distinct administrators of latest-period funds that also filed table IV."""
    latest = latest_snapshot(tab_i)
    funds = tab_iv.select(FUND, DATE).distinct()
    return (
        latest.join(funds, [FUND, DATE], "left_semi")
        .where(F.col("CNPJ_ADMIN").isNotNull())
        .select(F.col("CNPJ_ADMIN").alias("admin_id"))
        .distinct()
    )


def administrator_sanctions(tab_i: DataFrame, tab_iv: DataFrame, counts: DataFrame) -> DataFrame:
    """Latest-period funds with administrator, net assets and the administrator's case count.

    ``counts`` holds one row per administrator (``admin_id``, ``case_count``,
    ``lookup_status``). It is looked up once per administrator, not once per fund; an
    administrator without a page gets 0 and ``missing``.
    """
    return sanctions_of(latest_snapshot(tab_i), tab_iv, counts)


def sanctions_of(filings: DataFrame, tab_iv: DataFrame, counts: DataFrame) -> DataFrame:
    """The given rows of table I that also filed table IV, with their administrator's case count."""
    latest = filings.select(FUND, NAME, DATE, "CNPJ_ADMIN", "ADMIN")
    iv = tab_iv.select(FUND, DATE, "TAB_IV_A_VL_PL")
    paired = latest.join(iv, [FUND, DATE])
    looked_up = lookup_with_default(paired, counts, "CNPJ_ADMIN", {"case_count": 0, "lookup_status": "missing"}, dim_key="admin_id")
    return (
        looked_up.select(
            F.col(FUND).alias("fund_id"),
            F.col(NAME).alias("fund_name"),
            F.col(DATE).alias("period"),
            F.col("CNPJ_ADMIN").alias("admin_id"),
            F.col("ADMIN").alias("admin_name"),
            F.col("TAB_IV_A_VL_PL").cast(MONEY).alias("net_assets"),
            F.col("case_count").cast("bigint").alias("case_count"),
            "lookup_status",
        )
    )


def sector_exposures(tab_ii: DataFrame) -> DataFrame:
    """Long sector-exposure table: positive leaf values of every row, with shares per fund-period."""
    entries = unpivot_positive(tab_ii, [FUND, NAME, DATE], sector_leaf_columns(tab_ii.columns), "sector", "value")
    return share_of_group(entries, [FUND, DATE], "value").select(
        F.col(FUND).alias("fund_id"),
        F.col(NAME).alias("fund_name"),
        F.col(DATE).alias("period"),
        "sector",
        F.col("value").cast(MONEY).alias("value"),
        "share",
    )
