"""Default prediction on invoices made up for the test, whose payers differ in how often they pay."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest

from fundrisk.plans import default_risk
from fundrisk.plans.screening import INDICATORS

INVOICE = "id_boleto string, id_pagador string, id_beneficiario string, dt_emissao string, dt_vencimento string, dt_pagamento string, vlr_nominal string, vlr_baixa string"
PAYER = "id_cnpj string, line_no long, uf string, cd_cnae_prin string, " + ", ".join(f"{c} string" for _, c in INDICATORS)


def invoice(k, payer, assignor, issued, due, paid, value="100"):
    return (f"b{k}", payer, assignor, *(d and str(d) for d in (issued, due, paid)), value, None)


def ranked_right(rows) -> float:
    """The share of pairs of a default and a paid invoice in which the default has the greater chance."""
    lost, paid = ([r.default_chance for r in rows if r.defaulted is d] for d in (True, False))
    return sum((a > b) + (a == b) / 2 for a in lost for b in paid) / (len(lost) * len(paid))


@pytest.fixture(scope="module")
def payers(spark):
    return spark.createDataFrame([("P1", 2, "SP", "1", *["0.5"] * 7, "NaN")], PAYER)


def test_later_defaults_are_foreseen(spark, payers):
    pick, rows = random.Random(5), []
    for k in range(6000):
        payer = pick.randint(0, 59)
        issued = dt.date(2025, 1, 1) + dt.timedelta(pick.randint(0, 500))
        due = issued + dt.timedelta(30)
        bad = pick.random() < (0.6 if payer % 4 == 0 else 0.04)
        rows.append(invoice(k, f"p{payer}", pick.choice("AB"), issued, due, None if bad else due + dt.timedelta(pick.randint(-5, 15))))
    # Odd rows: repeated, without dates, payer or value; the last has no assignor.
    rows += [rows[0], invoice("x", None, "A", None, None, None, None), invoice("y", "p1", "A", "2026-02-30", "soon", None, "NaN"), invoice("z", "p1", None, None, None, None)]
    got = default_risk.default_prediction(spark.createDataFrame(rows, INVOICE), payers).collect()
    assert len(got) == 6002 and all(0 <= r.default_chance <= 1 for r in got)
    later = [r for r in got if r.held_out]
    assert len(later) > 500 and ranked_right(later) > 0.8
    assert abs(sum(r.default_chance for r in later) / len(later) - sum(r.defaulted for r in later) / len(later)) < 0.05


def test_history_holds_only_what_was_known_on_the_day_of_issue(spark):
    day = dt.date(2026, 1, 1)
    rows = [
        invoice(1, "p", "A", day, day + dt.timedelta(10), None),  # outcome known on 27 January
        invoice(2, "p", "B", dt.date(2026, 1, 26), dt.date(2026, 3, 1), dt.date(2026, 3, 16)),  # the last day in time
        invoice(3, "p", "B", dt.date(2026, 1, 27), dt.date(2026, 6, 20), None),  # open on 30 June
        invoice(4, "P ", "B", dt.date(2026, 6, 1), dt.date(2026, 6, 2), dt.date(2026, 6, 18)),  # one day too late
    ]
    outcomes = default_risk.invoice_outcomes(spark.createDataFrame(rows, INVOICE), "2026-06-30")
    got = {r.id_boleto: (r.defaulted, r.payer_ended, round(r.payer_share * (r.payer_ended + 10) - 1, 6)) for r in default_risk.with_history(outcomes, "payer_key", "payer").collect()}
    assert got == {"b1": (True, 0, 0), "b2": (False, 0, 0), "b3": (None, 1, 1), "b4": (True, 2, 1)}


def test_invoices_move_once_for_all_that_is_known_of_their_payer(spark):
    day = dt.date(2026, 1, 1)
    outcomes = default_risk.invoice_outcomes(spark.createDataFrame([invoice(1, "p", "A", day, day, None)], INVOICE), "2026-06-30")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = default_risk.with_history(outcomes, "payer_key", "payer")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert re.search(r"hashpartitioning\(payer_key#\d+, \d+\)", plan) and not re.search(r"hashpartitioning\(payer_key#\d+, issued#", plan)


def test_without_outcomes_there_is_no_chance(spark, payers):
    rows = [invoice(1, "p", "A", dt.date(2026, 6, 1), dt.date(2026, 6, 29), None)]
    assert [r.default_chance for r in default_risk.default_prediction(spark.createDataFrame(rows, INVOICE), payers).collect()] == [None]
    assert default_risk.default_prediction(spark.createDataFrame([], INVOICE), payers).count() == 0
