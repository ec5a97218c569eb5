"""Related assignors, peer percentiles and roll rates against brute-force versions; all rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from bisect import bisect_right
from calendar import monthrange
from collections import Counter, defaultdict

import pytest

from fundrisk.plans import payments, peer_standing

INVOICE = "id_beneficiario string, id_pagador string, vlr_nominal string, vlr_baixa string"


def groups_by_comparing_all(rows, limit):
    value = defaultdict(lambda: defaultdict(float))
    for assignor, payer, nominal, _ in rows:
        if assignor and payer and float(nominal) > 0:
            value[assignor][payer] += float(nominal)
    group = {a: a for a in value}
    for a in sorted(value):
        for b in sorted(value):
            total_a, total_b = sum(value[a].values()), sum(value[b].values())
            overlap = sum(min(value[a][p] / total_a, value[b][p] / total_b) for p in value[a].keys() & value[b].keys())
            if round(overlap, 9) >= limit:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    out = {}
    for a, g in group.items():
        members = [m for m in group if group[m] == g]
        by_payer = Counter()
        for m in members:
            by_payer.update(value[m])
        total = sum(by_payer.values())
        out[a] = (g, len(members), pytest.approx(total), pytest.approx(100 * max(by_payer.values()) / total))
    return out


def test_percentiles_within_all_months_so_far(spark):
    pick = random.Random(4)
    months = [dt.date(2026, m, 1) for m in (1, 2, 3)]
    rows = [(f"f{k}", month, pick.choice([None, 0.5, pick.random()]), pick.random(), None, float(k % 7)) for month in months for k in range(4000)]
    panel = spark.createDataFrame(rows, "fund_id string, period date, cash_ratio double, liquidity_ratio double, long_term_ratio double, adherence_score double")
    values = peer_standing.metric_values(panel)
    seen = defaultdict(list)
    for r in values.collect():
        seen[r.metric].append((r.period, r.value))
    peers = {(metric, month): sorted(v for p, v in all_ if p <= month) for metric, all_ in seen.items() for month in months}
    got = peer_standing.fund_peer_standing(values).collect()
    assert len(got) == sum(map(len, seen.values()))
    for r in got:
        known = peers[r.metric, r.period]
        assert r.peer_values == len(known)
        assert abs(r.percentile - 100 * bisect_right(known, r.value) / len(known)) < 0.5
    earlier, last = peer_standing.month_sketches(values.where("period < '2026-03-01'")), values.where("period = '2026-03-01'")
    for r in peer_standing.fund_peer_standing(last, earlier).collect():
        known = peers[r.metric, r.period]
        assert r.peer_values == len(known) and abs(r.percentile - 100 * bisect_right(known, r.value) / len(known)) < 0.5


def test_roll_rates_follow_each_invoice(spark):
    pick, start = random.Random(8), dt.date(2024, 11, 1)
    ends = [dt.date(y, m, monthrange(y, m)[1]) for y in (2025, 2026) for m in range(1, 13)][:18]

    def state(due, paid, day):
        late = (day - due).days
        return "paid" if paid and paid <= day else next((n for n, d in {"current": 0, "1-30": 30, "31-60": 60, "61-90": 90}.items() if late <= d), "over_90")

    rows, moves = [("bad", "A", "2026-02-30", "2026-03-01", None, "5", None), ("x", None, "2026-02-01", "2026-03-01", None, "5", None)], Counter()
    for k in range(500):
        assignor, value, issued = pick.choice("AAB"), pick.choice([0, 10, 25]), start + dt.timedelta(pick.randint(0, 600))
        due = issued + dt.timedelta(pick.choice([0, 15, 30, 90]))
        paid = pick.choice([None, due + dt.timedelta(pick.randint(-40, 120))])
        rows += [(f"b{k}", assignor, str(issued), str(due), paid and str(paid), str(value), None)] * pick.choice([1, 2])
        for day, after in zip(ends, ends[1:]):
            if issued <= day and state(due, paid, day) != "paid":
                moves[assignor, day, state(due, paid, day), state(due, paid, after)] += 1 + value * 1j
    whole = Counter()
    for (assignor, day, before, _), n in moves.items():
        whole[assignor, day, before] += n.imag
    want = {k: (int(n.real), n.imag, pytest.approx(100 * n.imag / whole[k[:3]]) if whole[k[:3]] else None) for k, n in moves.items()}
    columns = "id_boleto string, id_beneficiario string, dt_emissao string, dt_vencimento string, dt_pagamento string, vlr_nominal string, vlr_baixa string"
    got = {tuple(r)[:4]: tuple(r)[4:] for r in payments.roll_rates(spark.createDataFrame(rows, columns)).collect()}
    assert got == want
