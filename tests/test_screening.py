"""Worked cases for the receivables screening; ids and indicators are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fundrisk.plans import screening

INVOICE_COLS = ["id_boleto", "id_pagador", "id_beneficiario", "dt_emissao", "dt_vencimento", "dt_pagamento",
                "vlr_nominal", "vlr_baixa", "tipo_baixa", "tipo_especie"]
PAYER_COLS = ["id_cnpj", "cd_cnae_prin", "uf", "sacado_indice_liquidez_1m", "cedente_indice_liquidez_1m",
              "score_materialidade_evolucao", "media_atraso_dias", "indicador_liquidez_quantitativo_3m",
              "share_vl_inad_pag_bol_6_a_15d", "score_quantidade_v2", "score_materialidade_v2"]


def invoices(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in INVOICE_COLS))


def payers(spark, rows):
    return spark.createDataFrame([r + (i + 1,) for i, r in enumerate(rows)], ", ".join(f"{c} string" for c in PAYER_COLS) + ", line_no bigint")


def inv(i, payer, assignor="A", due="2026-03-10", paid=None, nominal="100"):
    return (f"b{i:03d}", payer, assignor, "2026-01-01", due, paid, nominal, None, None, "DM")


def payer(pid, liq, liq_q, inad, mat, delay, uf="SP"):
    return (pid, "4661300", uf, liq, None, "0", delay, liq_q, inad, "0", mat)


@pytest.mark.parametrize(
    "liq,liq_q,inad,mat,delay,score,alert,verdict",
    [
        ("0.9", "0.9", "0.05", "800", "9", 89.85, False, "Comprar"),
        ("1", "1", "0", "0", "90", 75.0, False, "Comprar"),
        ("1.2", "1.2", "0", "2000", "0", 100.0, False, "Comprar"),
        ("1", "1", "0.21", "1000", "0", 94.33, True, "Análise adicional"),
        ("0.6", "0.65", "0.2", "0", "90", 51.3, False, "Análise adicional"),
        ("0.3", "0.3", "0.5", "200", "120", 30.9, True, "Não Comprar"),
        ("0", "0", "0", "0", "0", 37.0, True, "Não Comprar"),
        (None, "x", None, None, None, 37.0, True, "Não Comprar"),
        ("0.6", "0.65", "0.2", "-100", "90", 49.8, False, "Não Comprar"),
    ],
)
def test_verdict_table(spark, liq, liq_q, inad, mat, delay, score, alert, verdict):
    r = screening.assignor_screening(invoices(spark, [inv(1, "P1")]), payers(spark, [payer("P1", liq, liq_q, inad, mat, delay)])).first()
    assert r.score == pytest.approx(score) and r.alert is alert and r.verdict == verdict


def test_means_over_distinct_matched_payers_and_no_match(spark):
    rows = [inv(i, "p1") for i in range(9)] + [inv(9, " P 2 "), inv(10, "nobody"), inv(11, "ghost", assignor="B"), inv(12, None, assignor=None)]
    pay = payers(spark, [payer("P1", "1.0", "1", "0", "0", "0"), payer("p2", "0.5", "1", "0", "0", "0")])
    out = {r.assignor_id: r for r in screening.assignor_screening(invoices(spark, rows), pay).collect()}
    assert set(out) == {"A", "B"}
    assert out["A"].liq == pytest.approx(0.75) and out["A"].matched_payers == 2 and out["A"].payers == 3
    assert out["A"].invoices == 11 and out["A"].rank == 1
    b = out["B"]
    assert (b.score, b.alert, b.verdict, b.liq, b.rank) == (0.0, False, "Não Comprar", None, 2)


def test_repeated_payer_keeps_its_last_line(spark):
    pay = payers(spark, [payer("P1", "0.1", "1", "0", "0", "0"), payer(" p1", "0.9", "1", "0", "0", "0")])
    master = {r.payer_key: r for r in screening.payer_master(pay).collect()}
    assert master["p1"].liq == 0.9 and master["p1"].lines == 2 and master["p1"].line_no == 2


def test_duplicating_invoices_leaves_the_score(spark):
    base = [inv(i, f"p{i % 3}") for i in range(6)]
    pay = payers(spark, [payer(f"p{i}", f"0.{i + 5}", "0.8", "0.1", "500", "10") for i in range(3)])
    one = screening.assignor_screening(invoices(spark, base), pay).first()
    two = screening.assignor_screening(invoices(spark, base + base), pay).first()
    assert one.score == pytest.approx(two.score) and two.invoices == 2 * one.invoices


def test_invoice_delay_statuses(spark):
    rows = [inv(1, "p", paid="2026-03-07"), inv(2, "p", paid="2026-03-22"), inv(3, "p", paid="2026-03-10"), inv(4, "p"),
            inv(5, "p", due="bad", paid="2026-03-10")]
    out = {r.id_boleto: (r.delay_days, r.status) for r in screening.invoice_delay(invoices(spark, rows)).collect()}
    assert out == {"b001": (-3, "early"), "b002": (12, "late"), "b003": (0, "on_time"), "b004": (None, "open"), "b005": (None, None)}


def test_limits_report_what_is_left_out(spark):
    rows = [inv(i, f"p{i:02d}") for i in range(30)]
    pay = payers(spark, [payer(f"p{i:02d}", "0.9", "0.9", "0", "0", "0") for i in range(10)])
    liq = screening.payer_liquidity_bands(invoices(spark, rows), pay).collect()
    assert len(liq) == 8 and {r.omitted for r in liq} == {2} and sorted(r.rank for r in liq) == list(range(1, 9))
    pv = screening.payer_verdicts(invoices(spark, rows), pay).collect()
    assert len(pv) == 24 and {r.omitted for r in pv} == {6}
    assert {r.verdict for r in pv if r.payer_key >= "p10"} == {"Sem dados"}


def test_state_rescore_keeps_portfolio_total(spark):
    rows = [inv(1, "sp1", nominal="100"), inv(2, "rj1", nominal="0"), inv(3, "rj1", nominal="50")]
    rows[1] = rows[1][:7] + ("30",) + rows[1][8:]
    pay = payers(spark, [payer("sp1", "0.9", "0.9", "0", "1000", "0", uf="SP"), payer("rj1", "0.2", "0.2", "0.5", "0", "90", uf="RJ")])
    sp = screening.rescore_by_state(invoices(spark, rows), pay, "SP").first()
    assert sp.total_value == pytest.approx(180.0) and sp.invoices == 1 and sp.matched_payers == 1
    matrix = {r.uf: r for r in screening.state_screening_matrix(invoices(spark, rows), pay).collect()}
    assert set(matrix) == {"SP", "RJ"} and matrix["RJ"].invoices == 2
    assert matrix["SP"].score == pytest.approx(sp.score)


def test_alert_never_buys(spark, data_root):
    from fundrisk import jobs

    df = jobs.assignor_screening(spark, f"{data_root}/sf0.01")
    assert df.where(F.col("alert") & (F.col("verdict") == "Comprar")).count() == 0
    ranks = sorted(r["rank"] for r in df.select("rank").collect())
    assert ranks == list(range(1, len(ranks) + 1))



def test_hot_assignor_and_payers_match_a_brute_force_screening(spark):
    import random

    import pandas as pd

    rnd = random.Random(11)
    payer_ids = [f"p{i:03d}" for i in range(60)]
    rows = []
    for i in range(3000):
        assignor = "HOT" if i % 3 == 0 else f"a{rnd.randint(0, 40)}"
        payer_id = "p000" if rnd.random() < 0.3 else rnd.choice(payer_ids + ["unknown"])
        rows.append((f"b{i:05d}", payer_id, assignor, "2026-01-01", "2026-02-01",
                     "2026-02-03" if i % 4 else None, str(rnd.randint(0, 500)), "7", None, "DM"))
    pay_rows = [payer(p, f"{rnd.random():.4f}", f"{rnd.random():.4f}", f"{rnd.random() / 3:.4f}", str(rnd.randint(0, 1200)), str(rnd.randint(0, 120)))
                for p in payer_ids[:50]]
    got = {r.assignor_id: r for r in screening.assignor_screening(invoices(spark, rows).repartition(6), payers(spark, pay_rows)).collect()}

    inv = pd.DataFrame(rows, columns=INVOICE_COLS)
    ind = pd.DataFrame(pay_rows, columns=PAYER_COLS).set_index("id_cnpj").astype({c: float for c in PAYER_COLS[3:]})
    for assignor, g in inv.groupby("id_beneficiario"):
        matched = sorted(set(g.id_pagador) & set(ind.index))
        m = ind.loc[matched]
        r = got[assignor]
        value = g.vlr_nominal.astype(float).where(g.vlr_nominal.astype(float) != 0, 7.0).sum()
        assert (r.invoices, r.payers, r.matched_payers) == (len(g), g.id_pagador.nunique(), len(matched))
        assert r.total_value == pytest.approx(value)
        assert r.liq == pytest.approx(m.sacado_indice_liquidez_1m.mean())
        expected = (30 * min(1, m.sacado_indice_liquidez_1m.mean()) + 18 * min(1, m.indicador_liquidez_quantitativo_3m.mean())
                    + 27 * (1 - min(1, m.share_vl_inad_pag_bol_6_a_15d.mean())) + 0.015 * min(1000, m.score_materialidade_v2.mean())
                    + 10 * (1 - min(1, m.media_atraso_dias.mean() / 90)))
        assert r.score == pytest.approx(expected)
    order = sorted(got.values(), key=lambda r: (-r.score, r.assignor_id))
    assert [r.assignor_id for r in order] == [r.assignor_id for r in sorted(got.values(), key=lambda r: r["rank"])]


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_assignors_with_the_same_payers_rank_by_id(spark, parts):
    import random

    # payer indicators whose sums differ in the last bits from one order to another
    rnd = random.Random(parts)
    pay_rows = [payer(f"p{k}", f"0.{k}1", f"0.{k}3", f"0.0{k}7", str(500 + k), str(k)) for k in range(1, 10)]
    rows = [inv(k, f"p{k % 9 + 1}", assignor=f"a{k // 9:03d}") for k in range(1800)]
    rnd.shuffle(rows)
    ranked = screening.assignor_screening(invoices(spark, rows).repartition(parts), payers(spark, pay_rows)).orderBy("rank").collect()
    assert [r.assignor_id for r in ranked] == [f"a{k:03d}" for k in range(200)]


def test_overdue_aging_buckets(spark):
    rows = [inv(1, "p", due="2026-06-30"), inv(2, "p", due="2026-06-15"), inv(3, "p", due="2026-05-31"),
            inv(4, "p", due="2026-01-01"), inv(5, "p", due="bad"), inv(6, "p", due="2026-06-01", paid="2026-06-02"),
            inv(7, "p", due="2026-06-16", nominal="x")]
    got = {r.bucket: (r.invoices, r.face_value) for r in screening.overdue_aging(invoices(spark, rows), "2026-06-30").collect()}
    assert got == {"current": (1, 100.0), "1-15": (2, 100.0), "16-30": (1, 100.0), "over_90": (1, 100.0), "undated": (1, 100.0)}


def test_assignor_payer_concentration(spark):
    rows = [inv(1, "p1", nominal="60"), inv(2, " P1", nominal="20"), inv(3, "p2", nominal="20"), inv(4, None, nominal="50"),
            inv(5, "p3", nominal="0")]
    r = screening.assignor_payer_concentration(invoices(spark, rows)).first()
    assert r.payers_with_value == 2
    assert r.hhi == pytest.approx(0.8 ** 2 + 0.2 ** 2) and r.top1_share == pytest.approx(0.8) and r.top3_share == pytest.approx(1.0)
