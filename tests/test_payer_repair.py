"""Repair of payer ids and time to payment against brute-force versions; all rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from fundrisk.plans import payer_repair, payments


def one_error(a: str, b: str) -> bool:
    alphabet = set(a + b)
    near = {a[:k] + a[k + 1 :] for k in range(len(a))} | {a[:k] + c + a[k:] for k in range(len(a) + 1) for c in alphabet}
    near |= {a[:k] + c + a[k + 1 :] for k in range(len(a)) for c in alphabet} | {a[:k] + a[k + 1] + a[k] + a[k + 2 :] for k in range(len(a) - 1)}
    return a != b and b in near


def test_candidates_are_all_payers_one_error_away(spark):
    pick = random.Random(6)
    payers = {"".join(pick.choices("abcé", k=pick.randint(1, 6))) for _ in range(150)}
    used = ["".join(pick.choices("abcé", k=pick.randint(0, 6))) for _ in range(400)] + ["no-such-payer", None]
    invoices = spark.createDataFrame([(k and f" {k.upper()} ",) for k in used], "id_pagador string")
    lines = spark.createDataFrame([(p.upper(),) for p in payers for _ in range(2)], "id_cnpj string")
    want = {}
    for key in {k for k in used if k is not None} - payers:
        candidates = sorted(p for p in payers if one_error(key, p))
        status = "unknown" if not candidates else "repaired" if len(candidates) == 1 else "ambiguous"
        want[key] = (used.count(key), candidates, status, candidates[0] if len(candidates) == 1 else None)
    got = {r.payer_key: tuple(r)[1:] for r in payer_repair.payer_id_repair(invoices, lines).collect()}
    assert got == want and {w[2] for w in want.values()} == {"unknown", "repaired", "ambiguous"}


def test_time_to_payment_counts_open_invoices_while_they_are_seen(spark):
    pick, start, end = random.Random(3), dt.date(2026, 1, 1), dt.date(2026, 6, 30)
    rows, times = [], {}
    for k in range(600):
        assignor, issued = pick.choice("AAB"), start + dt.timedelta(pick.randint(0, 200))
        paid = pick.choice([None, issued + dt.timedelta(pick.choice([-3, 0, 5, 10, 10, 30, 90]))])
        rows += [(f"b{k}", assignor, issued.isoformat(), paid and paid.isoformat())] * pick.choice([1, 1, 2])
        if issued <= end:
            open_ = paid is None or paid > end
            times.setdefault(assignor, []).append((max(0, ((end if open_ else paid) - issued).days), not open_))
    rows += [("x", "A", "bad", "2026-02-01"), ("y", None, "2026-02-01", None)]
    want = {}
    for assignor, seen in times.items():
        share = 1.0
        for day in sorted({t for t, paid in seen if paid}):
            at_risk, paid = sum(t >= day for t, _ in seen), sum(t == day and p for t, p in seen)
            share *= 1 - paid / at_risk
            want[assignor, day] = (at_risk, paid, pytest.approx(share))
    invoices = spark.createDataFrame(rows, "id_boleto string, id_beneficiario string, dt_emissao string, dt_pagamento string")
    got = {(r.assignor_id, r.day): (r.at_risk, r.paid, r.unpaid_share) for r in payments.time_to_payment(invoices).collect()}
    assert got == want
