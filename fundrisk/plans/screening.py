"""Receivables screening: payer indicators, payer score and a buy / review / reject verdict.

An invoice file lists invoices (``id_boleto``) of assignors (``id_beneficiario``) on payers
(``id_pagador``); a payer file gives each payer's indicators. Payer ids match after
lower-casing and removing all white space, a repeated payer keeps its last line, and numbers
are read by their leading number (else 0), as the upload page reads them.

Every assignor is screened at once. The plan first reduces invoices to one row per
(assignor, payer) pair with counts and sums (a partial aggregate, so a hot assignor or payer is
combined map-side), then joins the much smaller pair table to the payer dimension, then
aggregates per assignor. Positions come from a distributed global rank.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundrisk.functions.bands import classify_bands
from fundrisk.functions.numbers import leading_number, round9
from fundrisk.functions.text import payer_key
from fundrisk.operators.concentration import concentration
from fundrisk.operators.ranking import global_rank, limit_per_group

# Payer-file columns and the short names used in results.
INDICATORS = [
    ("liq", "sacado_indice_liquidez_1m"),
    ("ced_liq", "cedente_indice_liquidez_1m"),
    ("liq_q", "indicador_liquidez_quantitativo_3m"),
    ("inad", "share_vl_inad_pag_bol_6_a_15d"),
    ("delay", "media_atraso_dias"),
    ("mat", "score_materialidade_v2"),
    ("mat_evol", "score_materialidade_evolucao"),
    ("qtd", "score_quantidade_v2"),
]
SCREENED = ["liq", "liq_q", "inad", "delay", "mat", "mat_evol", "qtd"]

# Score weights (points out of 100) and hard-alert limits.
WEIGHT_LIQ, WEIGHT_LIQ_Q, WEIGHT_INAD, WEIGHT_MAT, WEIGHT_DELAY = 30.0, 18.0, 27.0, 15.0, 10.0
DELAY_SCALE_DAYS = 90.0
ALERT_INAD_ABOVE, ALERT_LIQ_BELOW, ALERT_LIQ_Q_BELOW = 0.20, 0.60, 0.65
BUY_FROM, REJECT_BELOW = 75.0, 50.0

BUY, REVIEW, REJECT, NO_DATA = "Comprar", "Análise adicional", "Não Comprar", "Sem dados"
VERDICTS = [BUY, REVIEW, REJECT]
ASSIGNOR = "id_beneficiario"


def _cap(c: Column, cap: float) -> Column:
    return F.when(c > cap, F.lit(cap)).otherwise(c)


def payer_score(liq: Column, liq_q: Column, inad: Column, mat: Column, delay: Column) -> Column:
    """0-100 payer score from (mean) indicators; averages are taken before capping."""
    return (
        WEIGHT_LIQ * _cap(liq, 1.0)
        + WEIGHT_LIQ_Q * _cap(liq_q, 1.0)
        + WEIGHT_INAD * (1.0 - _cap(inad, 1.0))
        + WEIGHT_MAT * _cap(mat, 1000.0) / 1000.0
        + WEIGHT_DELAY * (1.0 - _cap(delay / DELAY_SCALE_DAYS, 1.0))
    )


def _breached(liq: Column, liq_q: Column, inad: Column) -> dict[str, Column]:
    """The critical limits and whether each is broken, compared after rounding to 9 decimals."""
    return {
        "inad": F.round(inad, 9) > ALERT_INAD_ABOVE,
        "liq": F.round(liq, 9) < ALERT_LIQ_BELOW,
        "liq_q": F.round(liq_q, 9) < ALERT_LIQ_Q_BELOW,
    }


def hard_alert(liq: Column, liq_q: Column, inad: Column) -> Column:
    """A breach of any critical limit."""
    return reduce(Column.__or__, _breached(liq, liq_q, inad).values())


def with_breaches(screened: DataFrame) -> DataFrame:
    """Screened assignors with ``breaches``, the names of the limits behind an alert; empty without one."""
    limits = _breached(F.col("liq"), F.col("liq_q"), F.col("inad"))
    names = F.array_compact(F.array(*[F.when(F.col("alert") & broken, F.lit(name)) for name, broken in limits.items()]))
    return screened.withColumn("breaches", names)


def verdict(score: Column, alert: Column) -> Column:
    """Buy at 75 or more without an alert, reject below 50, otherwise review."""
    s = F.round(score, 9)
    return F.when(s < REJECT_BELOW, F.lit(REJECT)).when((s >= BUY_FROM) & ~alert, F.lit(BUY)).otherwise(F.lit(REVIEW))


def invoice_value() -> Column:
    """Face value, or the settled value where the face value is 0 (leading-number parse)."""
    nominal = leading_number("vlr_nominal")
    return F.when(nominal == 0, leading_number("vlr_baixa")).otherwise(nominal)


def payer_master(payers: DataFrame) -> DataFrame:
    """One row per normalised payer id from its last line, with parsed indicators."""
    keyed = payers.withColumn("payer_key", payer_key("id_cnpj"))
    raw_cols = ["line_no", "uf", "cd_cnae_prin"] + [src for _, src in INDICATORS]
    picked = keyed.groupBy("payer_key").agg(
        F.max_by(F.struct(*raw_cols), "line_no").alias("_r"), F.count(F.lit(1)).alias("lines")
    )
    return picked.select(
        "payer_key",
        F.col("_r.line_no").alias("line_no"),
        F.col("_r.uf").alias("uf"),
        F.col("_r.cd_cnae_prin").alias("cd_cnae_prin"),
        *[leading_number(F.col(f"_r.{src}")).alias(name) for name, src in INDICATORS],
        F.col("lines").cast("bigint").alias("lines"),
    )


def enriched_invoices(invoices: DataFrame, master: DataFrame) -> DataFrame:
    """Each invoice row with its payer's indicators and a ``matched`` flag.

    Row-level output, so the invoices are joined directly; a hot payer's skewed partition is
    split by adaptive execution's skew-join handling.
    """
    dim = master.select("payer_key", "uf", "cd_cnae_prin", *SCREENED, F.lit(True).alias("_found"))
    inv = invoices.select(
        "id_boleto", "id_pagador", ASSIGNOR, payer_key("id_pagador").alias("payer_key"),
        leading_number("vlr_nominal").alias("nominal"),
    )
    return inv.join(dim, "payer_key", "left").select(
        "id_boleto", "id_pagador", ASSIGNOR, "payer_key",
        F.coalesce(F.col("_found"), F.lit(False)).alias("matched"),
        "uf", "cd_cnae_prin", *SCREENED, "nominal",
    )


def invoice_pairs(invoices: DataFrame) -> DataFrame:
    """One row per (assignor, payer key) with invoice count, value and paid count."""
    return (
        invoices.where(F.col(ASSIGNOR).isNotNull())
        .select(
            F.col(ASSIGNOR).alias("assignor_id"),
            payer_key("id_pagador").alias("payer_key"),
            invoice_value().alias("_value"),
            F.col("dt_pagamento").isNotNull().alias("_paid"),
        )
        .groupBy("assignor_id", "payer_key")
        .agg(
            F.count(F.lit(1)).alias("invoices"),
            F.sum("_value").alias("value"),
            F.count_if("_paid").alias("paid"),
        )
    )


def matched_pairs(pairs: DataFrame, master: DataFrame) -> DataFrame:
    """Pairs whose payer is in the payer file, with the payer's attributes."""
    return pairs.where(F.col("payer_key").isNotNull()).join(master, "payer_key")


def pairs_with_payers(pairs: DataFrame, master: DataFrame) -> DataFrame:
    """Every pair with its payer's attributes and ``_matched`` (NULL keys match nothing)."""
    dim = master.select("payer_key", "uf", "cd_cnae_prin", *SCREENED, F.lit(True).alias("_found"))
    return pairs.join(dim, "payer_key", "left").withColumn("_matched", F.coalesce(F.col("_found"), F.lit(False))).drop("_found")


def portfolio_and_means(in_scope: Column | None = None) -> list[Column]:
    """Aggregates giving portfolio totals over all pairs and indicator means over matched pairs.

    ``in_scope`` narrows the matched pairs that count for the means and counts (a state filter).
    """
    m = F.col("_matched") if in_scope is None else (F.col("_matched") & in_scope)
    return [
        F.sum("invoices").cast("bigint").alias("invoices"),
        F.count("payer_key").cast("bigint").alias("payers"),
        F.sum("value").alias("total_value"),
        F.sum("paid").alias("_paid"),
        F.count_if(m).cast("bigint").alias("matched_payers"),
        F.sum(F.when(m, F.col("invoices"))).cast("bigint").alias("matched_invoices"),
        *[F.avg(F.when(m, F.col(c))).alias(c) for c in SCREENED],
    ]


def indicator_means(matched: DataFrame, keys: list[str]) -> DataFrame:
    """Unweighted means of the indicators over distinct matched payers, per ``keys``."""
    return matched.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("matched_payers"),
        F.sum("invoices").cast("bigint").alias("matched_invoices"),
        *[F.avg(c).alias(c) for c in SCREENED],
    )


def _scored(df: DataFrame) -> DataFrame:
    """Score, alert and verdict from mean columns; no matched payer gives 0, no alert, reject."""
    has = F.coalesce(F.col("matched_payers"), F.lit(0)) > 0
    score = F.when(has, payer_score(F.col("liq"), F.col("liq_q"), F.col("inad"), F.col("mat"), F.col("delay"))).otherwise(F.lit(0.0))
    alert = F.when(has, hard_alert(F.col("liq"), F.col("liq_q"), F.col("inad"))).otherwise(F.lit(False))
    return df.withColumn("score", score).withColumn("alert", alert).withColumn("verdict", verdict(F.col("score"), F.col("alert")))


def assignor_screening(invoices: DataFrame, payers: DataFrame) -> DataFrame:
    """Every assignor with portfolio totals, payer means, score, alert, verdict and rank.

    Ranks compare scores rounded to 9 decimals, so that equal portfolios rank by assignor id and
    not by the last bits of their sums.
    """
    joined = pairs_with_payers(invoice_pairs(invoices), payer_master(payers))
    rows = joined.groupBy("assignor_id").agg(*portfolio_and_means()).withColumn(
        "pct_paid", 100.0 * F.col("_paid") / F.col("invoices")
    )
    scored = _scored(rows)
    ranked = global_rank(scored, [round9(F.col("score")).desc(), F.col("assignor_id").asc()])
    return ranked.select(
        "assignor_id", "rank", "invoices", "payers", "matched_payers", "total_value", "pct_paid",
        *SCREENED, "score", "alert", "verdict",
    )


def ranking_by_verdict(screening: DataFrame, wanted: str = BUY) -> DataFrame:
    """The ranking shown for one verdict; ranks are the overall ones, computed before filtering."""
    return screening.where(F.col("verdict") == wanted).select(
        "assignor_id", "rank", "invoices", "payers", "total_value", "score", "verdict"
    )


def verdict_summary(screening: DataFrame) -> DataFrame:
    """Assignors per verdict (0 when none) and the total."""
    spark = screening.sparkSession
    labels = spark.createDataFrame([(v,) for v in VERDICTS], "verdict string")
    counts = screening.groupBy("verdict").agg(F.count(F.lit(1)).alias("assignors"))
    per = labels.join(counts, "verdict", "left").select(
        "verdict", F.coalesce(F.col("assignors"), F.lit(0)).cast("bigint").alias("assignors")
    )
    total = screening.agg(F.count(F.lit(1)).cast("bigint").alias("assignors")).select(F.lit("Total").alias("verdict"), "assignors")
    return per.unionByName(total)


KPI_BANDS = {
    "liq_band": ("liq", [(">=", 0.70, "green")], "red"),
    "liq_q_band": ("liq_q", [(">=", 0.80, "green"), (">=", 0.60, "amber")], "red"),
    "delay_band": ("delay", [("<=", 7.0, "green"), ("<=", 15.0, "amber")], "red"),
    "inad_band": ("inad", [("<", 0.10, "green"), ("<", 0.20, "amber")], "red"),
}


def assignor_kpi_bands(screening: DataFrame) -> DataFrame:
    """Headline indicators of assignors with matched payers, four with traffic-light bands."""
    return screening.where(F.col("matched_payers") > 0).select(
        "assignor_id",
        (100.0 * F.col("liq")).alias("liq_pct"),
        (100.0 * F.col("liq_q")).alias("liq_q_pct"),
        F.col("delay").alias("delay_days"),
        (100.0 * F.col("inad")).alias("inad_pct"),
        "mat", "mat_evol", "qtd",
        *[classify_bands(F.col(src), bands, default).alias(name) for name, (src, bands, default) in KPI_BANDS.items()],
    )


LIQUIDITY_BANDS = [(">=", 0.80, "green"), (">=", 0.50, "amber")]


def payer_liquidity_bands(invoices: DataFrame, payers: DataFrame, n: int = 8) -> DataFrame:
    """First ``n`` matched payers of each assignor by payer key, banded on one-month liquidity."""
    matched = matched_pairs(invoice_pairs(invoices), payer_master(payers))
    first = limit_per_group(matched, ["assignor_id"], [F.col("payer_key")], n)
    return first.select(
        "assignor_id", "payer_key", "rank", "liq",
        classify_bands(F.col("liq"), LIQUIDITY_BANDS, "red").alias("band"), "omitted",
    )


def payer_verdicts(invoices: DataFrame, payers: DataFrame, n: int = 24) -> DataFrame:
    """First ``n`` payers of each assignor by key, each scored alone; unknown payers get no data."""
    master = payer_master(payers)
    pairs = invoice_pairs(invoices).where(F.col("payer_key").isNotNull())
    joined = pairs.join(master.withColumn("_found", F.lit(True)), "payer_key", "left")
    first = limit_per_group(joined, ["assignor_id"], [F.col("payer_key")], n)
    found = F.col("_found").isNotNull()
    score = F.when(found, payer_score(F.col("liq"), F.col("liq_q"), F.col("inad"), F.col("mat"), F.col("delay")))
    alert = F.when(found, hard_alert(F.col("liq"), F.col("liq_q"), F.col("inad")))
    return first.select(
        "assignor_id", "payer_key", "rank", F.col("invoices").cast("bigint").alias("invoices"), "uf", "cd_cnae_prin",
        "liq", "liq_q", "delay", "inad", "mat", "mat_evol",
        score.alias("score"), alert.alias("alert"),
        F.when(found, verdict(score, alert)).otherwise(F.lit(NO_DATA)).alias("verdict"),
        "omitted",
    )


def invoice_delay(invoices: DataFrame, n: int = 100) -> DataFrame:
    """First ``n`` invoices of each assignor with days from due date to payment and a status."""
    from fundrisk.functions.dates import iso_date

    rows = invoices.where(F.col(ASSIGNOR).isNotNull()).withColumnRenamed(ASSIGNOR, "assignor_id")
    order = [F.col("id_boleto").asc_nulls_first(), F.col("dt_pagamento").asc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in rows.columns if c not in ("assignor_id", "id_boleto", "dt_pagamento")
    ]
    first = limit_per_group(rows, ["assignor_id"], order, n)
    due, paid = iso_date("dt_vencimento"), iso_date("dt_pagamento")
    delay = F.datediff(paid, due).cast("bigint")
    status = (
        F.when(paid.isNull(), F.lit("open"))
        .when(due.isNull(), F.lit(None))
        .when(delay < 0, F.lit("early"))
        .when(delay == 0, F.lit("on_time"))
        .otherwise(F.lit("late"))
    )
    return first.select(
        "assignor_id", "rank", "id_boleto", "id_pagador", due.alias("due_date"), paid.alias("paid_date"),
        leading_number("vlr_nominal").alias("nominal"), delay.alias("delay_days"), status.alias("status"), "omitted",
    )


def rescore_by_state(invoices: DataFrame, payers: DataFrame, state: str = "SP") -> DataFrame:
    """Each assignor rescored over its payers of one state; the portfolio total stays unfiltered."""
    joined = pairs_with_payers(invoice_pairs(invoices), payer_master(payers))
    rows = joined.groupBy("assignor_id").agg(*portfolio_and_means(F.col("uf") == state)).select(
        "assignor_id",
        F.coalesce(F.col("matched_invoices"), F.lit(0)).cast("bigint").alias("invoices"),
        "matched_payers", "total_value", *SCREENED,
    )
    return _scored(rows).select(
        "assignor_id", "invoices", "matched_payers", "total_value", "liq", "liq_q", "inad", "delay", "mat",
        "score", "alert", "verdict",
    )


def screening_page_by_state(invoices: DataFrame, payers: DataFrame, state: str = "SP", cards: int = 24, listed: int = 100) -> DataFrame:
    """Everything the screening page shows of each assignor while a payer state is selected.

    ``rank`` and ``total_value`` are those of the whole portfolio. Score, verdict, indicator bands, the first
    ``cards`` payers and the first ``listed`` invoices come from invoices whose payer is filed in ``state``;
    without any, bands are NULL and lists empty. Both lists are cut before they are gathered, so a hot
    assignor costs no more memory than any other, and only totals per assignor are ever written.
    """
    here = payer_master(payers).where(F.col("uf") == state).select(F.col("payer_key").alias("_key"))
    selected = invoices.join(here, payer_key("id_pagador") == F.col("_key"), "left_semi")

    def gathered(rows: DataFrame, name: str, omitted: str, *fields: str) -> DataFrame:
        in_order = F.array_sort(F.collect_list(F.struct("rank", *fields)))
        return rows.groupBy("assignor_id").agg(F.transform(in_order, lambda r: F.struct(*[r[f].alias(f) for f in fields])).alias(name), F.max("omitted").alias(omitted))

    shown = [
        gathered(payer_verdicts(selected, payers, cards), "payers", "payers_omitted", "payer_key", "invoices", "verdict"),
        gathered(invoice_delay(selected, listed), "invoice_list", "invoices_omitted", "id_boleto", "delay_days", "status"),
    ]
    scored = rescore_by_state(invoices, payers, state)
    bands = [F.when(F.col("matched_payers") > 0, classify_bands(F.col(src), limits, default)).alias(name) for name, (src, limits, default) in KPI_BANDS.items()]
    page = assignor_screening(invoices, payers).select("assignor_id", "rank", "total_value").join(scored.select("assignor_id", "score", "alert", "verdict", *bands), "assignor_id")
    for part in shown:
        page = page.join(part, "assignor_id", "left")
    for name, omitted in (("payers", "payers_omitted"), ("invoice_list", "invoices_omitted")):
        page = page.withColumn(name, F.coalesce(name, F.array().cast(page.schema[name].dataType))).withColumn(omitted, F.coalesce(omitted, F.lit(0)))
    return page


def state_screening_matrix(invoices: DataFrame, payers: DataFrame) -> DataFrame:
    """Every assignor rescored for every payer state it sells into, in one aggregation."""
    joined = pairs_with_payers(invoice_pairs(invoices), payer_master(payers))
    groups = joined.groupBy("assignor_id", "uf").agg(*portfolio_and_means())
    rows = (
        groups.withColumn("total_value", F.sum("total_value").over(Window.partitionBy("assignor_id")))
        .where(F.col("uf").isNotNull() & (F.col("matched_payers") > 0))
        .drop("invoices")
        .withColumnRenamed("matched_invoices", "invoices")
    )
    return _scored(rows).select(
        "assignor_id", "uf", "invoices", "matched_payers", "total_value", "liq", "liq_q", "inad", "delay", "mat",
        "score", "alert", "verdict",
    )


def assignor_vs_market(invoices: DataFrame, payers: DataFrame) -> DataFrame:
    """Each assignor against the market mean over all distinct matched (assignor, payer) pairs."""
    master = payer_master(payers)
    matched = matched_pairs(invoice_pairs(invoices), master)
    own = indicator_means(matched, ["assignor_id"])
    market = matched.select(F.struct(*[F.avg(c).alias(c) for c in ["liq", "liq_q", "mat", "mat_evol", "inad", "delay"]])).scalar()
    delay_scale = F.greatest(F.col("delay"), market["delay"], F.lit(1.0))

    def m(c: str) -> Column:
        return market[c]

    def dim(name: str, own_v: Column, mkt_v: Column, own_raw=None, mkt_raw=None) -> Column:
        return F.struct(
            F.lit(name).alias("dimension"), own_v.alias("own_value"), mkt_v.alias("market_value"),
            (own_raw if own_raw is not None else F.lit(None).cast("double")).alias("own_raw"),
            (mkt_raw if mkt_raw is not None else F.lit(None).cast("double")).alias("market_raw"),
        )

    dims = F.array(
        dim("liq", _cap(F.col("liq"), 1.0) * 100.0, _cap(m("liq"), 1.0) * 100.0),
        dim("liq_q", _cap(F.col("liq_q"), 1.0) * 100.0, _cap(m("liq_q"), 1.0) * 100.0),
        dim("mat", _cap(F.col("mat"), 1000.0) / 10.0, _cap(m("mat"), 1000.0) / 10.0),
        dim("mat_evol", _cap(F.col("mat_evol"), 1000.0) / 10.0, _cap(m("mat_evol"), 1000.0) / 10.0),
        dim("inad", (1.0 - _cap(F.col("inad"), 1.0)) * 100.0, (1.0 - _cap(m("inad"), 1.0)) * 100.0),
        dim("delay", (1.0 - F.col("delay") / delay_scale) * 100.0, (1.0 - m("delay") / delay_scale) * 100.0, F.col("delay"), m("delay")),
    )
    return own.select("assignor_id", F.inline(dims))


def approx_payer_reach(invoices: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Approximate distinct payers per assignor (HyperLogLog sketch, mergeable map-side, near exact for small groups)."""
    return (
        invoices.where(F.col(ASSIGNOR).isNotNull())
        .groupBy(F.col(ASSIGNOR).alias("assignor_id"))
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg(payer_key("id_pagador"), log2_buckets)).cast("double").alias("payers_approx"),
            F.count(F.lit(1)).cast("bigint").alias("invoices"),
        )
    )


def assignor_payer_concentration(invoices: DataFrame) -> DataFrame:
    """How much each assignor's portfolio depends on a few payers.

    Per assignor: the Herfindahl index of its invoice value across payer keys (positive totals
    only, unknown payer ids included as filed, NULL ids left out), the largest and top-three
    payer shares, and the number of payers with value.
    """
    pairs = invoice_pairs(invoices).where(F.col("payer_key").isNotNull() & (F.col("value") > 0))
    conc = concentration(pairs.select("assignor_id", "payer_key", "value"), ["assignor_id"])
    counts = pairs.groupBy("assignor_id").agg(F.count(F.lit(1)).cast("bigint").alias("payers_with_value"))
    return conc.join(counts, "assignor_id").select("assignor_id", "payers_with_value", "hhi", "top1_share", "top3_share")


AGING_BUCKETS = [(0, "current"), (15, "1-15"), (30, "16-30"), (60, "31-60"), (90, "61-90")]
AGING_OVER = "over_90"


def overdue_aging(invoices: DataFrame, as_of: str = "2026-06-30") -> DataFrame:
    """Open invoices of each assignor by days past due at ``as_of``: count and face value per bucket.

    Open means no payment date; an invoice without a valid due date is ``undated``. Value is the
    face value (leading-number parse, else 0).
    """
    from fundrisk.functions.dates import iso_date

    due = iso_date("dt_vencimento")
    days = F.datediff(F.to_date(F.lit(as_of)), due)
    bucket = F.when(due.isNull(), F.lit("undated"))
    for limit, label in AGING_BUCKETS:
        bucket = bucket.when(days <= limit, F.lit(label))
    bucket = bucket.otherwise(F.lit(AGING_OVER))
    return (
        invoices.where(F.col(ASSIGNOR).isNotNull() & F.col("dt_pagamento").isNull())
        .groupBy(F.col(ASSIGNOR).alias("assignor_id"), bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("invoices"), F.sum(leading_number("vlr_nominal")).alias("face_value"))
    )
