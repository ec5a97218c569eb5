"""Overdue alerts, double sales, the backtest and the screening page; all invoices are made up for the test."""

from __future__ import annotations

import datetime as dt
import random
import time
import uuid

import pytest

from fundrisk.plans import double_sales, payments, screening
from fundrisk.plans.alert_backtest import alert_backtest
from fundrisk.session import run_dir
from fundrisk.sources.tables import read_table
from fundrisk.streaming import overdue_alerts as alerts

INVOICES = "id_beneficiario string, id_boleto string, dt_vencimento string, dt_pagamento string"


def land(spark, folder, rows):
    spark.createDataFrame(rows, INVOICES).coalesce(1).write.mode("append").parquet(folder)


def watch(spark, folder, out, **options):
    schema = spark.createDataFrame([], INVOICES).schema
    alerts.start_overdue_alerts(spark, f"{folder}/*.parquet", schema, out, "2026-06-30", **options).awaitTermination()
    return sorted((tuple(r) for r in alerts.raised_alerts(spark, out).collect()), key=str)


def test_alerts_follow_the_earliest_dates_in_any_order_of_arrival(spark):
    pick, start, end = random.Random(4), dt.date(2026, 5, 1), dt.date(2026, 6, 30)
    rows, known = [("A", "bad date", "2026-13-01", None), (None, "b", "2026-05-01", None)], {}
    for k in range(150):
        key, due = (pick.choice("AB"), pick.choice([None, f"b{k % 60}"])), start + dt.timedelta(pick.randint(0, 60))
        paid = pick.choice([None, due + dt.timedelta(pick.choice([-2, 5, 6, 15, 16, 40]))])
        rows.append((*key, due.isoformat(), paid and paid.isoformat()))
        dues, paids = known.setdefault(key, ([], []))
        dues.append(due)
        paids += [paid] if paid and paid <= end else []
    want = []
    for key, (dues, paids) in known.items():
        for level in (6, 16):
            day, paid = min(dues) + dt.timedelta(level), min(paids, default=None)
            if day <= end and (paid is None or paid >= day):
                want.append((*key, level, day, paid))
    for order in (1, 2):
        random.Random(order).shuffle(rows)
        folder, out = run_dir(spark, "landed"), run_dir(spark, "alerts")
        land(spark, folder, rows[:80])
        watch(spark, folder, out)
        land(spark, folder, rows[80:] + rows[:9])  # the stream goes on from its checkpoint
        assert watch(spark, folder, out) == sorted(want, key=str)


def test_many_invoices_share_few_states(spark):
    folder, out = run_dir(spark, "landed"), run_dir(spark, "alerts")
    rows = spark.range(40_000).selectExpr("concat('a', id % 7)", "concat('b', id)", "date_format(date_add(date '2026-06-01', int(id % 20)), 'yyyy-MM-dd')", "cast(null as string)")
    rows.toDF("id_beneficiario", "id_boleto", "dt_vencimento", "dt_pagamento").write.parquet(folder)
    query = alerts.start_overdue_alerts(spark, f"{folder}/*.parquet", spark.read.parquet(folder).schema, out, "2026-06-30")
    query.awaitTermination()
    states = sum(s["numRowsTotal"] for s in query.lastProgress["stateOperators"])
    assert 0 < states <= alerts.GROUPS < 40_000 / 10
    found = alerts.raised_alerts(spark, out).groupBy("level").count().collect()
    assert dict(map(tuple, found)) == {6: 40_000, 16: 28_000}


def test_an_alert_comes_on_its_day_without_a_new_row(spark):
    moment = dt.datetime.now(dt.timezone.utc) + dt.timedelta(seconds=20)
    due = moment.date() - dt.timedelta(6)
    folder, out = run_dir(spark, "landed"), run_dir(spark, "alerts")
    land(spark, folder, [("A", uuid.uuid4().hex, due.isoformat(), None)])
    query = alerts.start_overdue_alerts(
        spark, f"{folder}/*.parquet", spark.createDataFrame([], INVOICES).schema, out,
        second_of_day=moment.hour * 3600 + moment.minute * 60 + moment.second, available_now=False,
    )
    try:
        while not query.lastProgress and query.isActive:
            time.sleep(0.2)
        assert alerts.raised_alerts(spark, out).count() == 0 or dt.datetime.now(dt.timezone.utc) >= moment
        limit = time.time() + 60
        while not alerts.raised_alerts(spark, out).count() and time.time() < limit:
            time.sleep(1)
        assert [(r.level, r.alert_date) for r in alerts.raised_alerts(spark, out).collect()] == [(6, moment.date())]
    finally:
        query.stop()


def test_double_sales_are_all_close_pairs_of_two_assignors(spark):
    pick, start = random.Random(5), dt.date(2026, 1, 1)
    rows, each = [], {}
    for k in range(300):
        key = (pick.choice(["p", " P", "q"]), pick.choice("ABC"), f"b{pick.randint(0, 150)}")
        due, value = start + dt.timedelta(pick.randint(0, 60)), pick.choice(["10.5", "10.50", "0", "7"])
        rows += [(*key, due.isoformat(), value, "0")] * pick.choice([1, 2])
        seen = each.setdefault((key[0].strip().lower(), *key[1:]), [due, 0.0])
        seen[:] = min(seen[0], due), max(seen[1], float(value))
    rows += [("p", "A", "undated", "soon", "7", "0"), (None, "A", "n", "2026-01-05", "7", "0"), ("p", None, "n", "2026-01-05", "7", "0")]
    want = {
        (p, v, a, b, d, a2, b2, d2)
        for (p, a, b), (d, v) in each.items() for (p2, a2, b2), (d2, v2) in each.items()
        if p == p2 and v == v2 > 0 and a < a2 and abs((d - d2).days) <= 5
    }
    frame = spark.createDataFrame(rows, "id_pagador string, id_beneficiario string, id_boleto string, dt_vencimento string, vlr_nominal string, vlr_baixa string")
    got = [tuple(r) for r in double_sales.double_assignments(frame).collect()]
    assert len(got) == len(want) > 50 and set(got) == want


def test_backtest_equals_a_separate_measure_of_each_month(spark, data_root):
    invoices, payers = (read_table(spark, f"{data_root}/sf0.001", name) for name in ("invoices", "payers"))
    got = {(r.cut_off, r.assignor_id): r for r in alert_backtest(invoices).collect()}
    assert len({day for day, _ in got}) == 10
    for day in ("2025-03-31", "2025-12-31"):
        known = {r.payer_key: r for r in payments.payer_indicators_from_invoices(invoices, payers, day).collect()}
        sold = {}
        for r in invoices.select("id_beneficiario", screening.payer_key("id_pagador").alias("p"), payments.iso_date("dt_emissao").alias("issued")).collect():
            if r.id_beneficiario is not None and r.issued and r.issued.isoformat() <= day:
                sold.setdefault(r.id_beneficiario, set()).add(r.p)
        cut = dt.date.fromisoformat(day)
        assert {a for d, a in got if d == cut} == set(sold)
        for assignor, keys in sold.items():
            row = got[cut, assignor]
            for name, source in (("liq", "liq"), ("liq_q", "liq_q"), ("inad", "late_6_15")):
                values = [known[k][source] for k in keys if k in known and known[k][source] is not None]
                assert row[name] == (pytest.approx(sum(values) / len(values)) if values else None)
            assert row.next_value >= row.unpaid_value >= 0 and (row.unpaid_pct is None) == (row.next_value == 0)


def test_screening_page_agrees_with_the_single_reports(spark, data_root):
    invoices, payers = (read_table(spark, f"{data_root}/sf0.001", name) for name in ("invoices", "payers"))
    page = {r.assignor_id: r for r in screening.screening_page_by_state(invoices, payers, "SP", cards=3, listed=5).collect()}
    overall = {r.assignor_id: r for r in screening.assignor_screening(invoices, payers).collect()}
    scored = {r.assignor_id: r for r in screening.rescore_by_state(invoices, payers, "SP").collect()}
    assert page.keys() == overall.keys()
    cards = {}
    for r in screening.payer_verdicts(invoices, payers, 10**6).where("uf = 'SP'").orderBy("payer_key").collect():
        cards.setdefault(r.assignor_id, []).append((r.payer_key, r.invoices, r.verdict))
    for assignor, row in page.items():
        assert (row.rank, row.score, row.verdict) == (overall[assignor].rank, pytest.approx(scored[assignor].score), scored[assignor].verdict)
        mine = cards.get(assignor, [])
        assert [tuple(p) for p in row.payers] == mine[:3] and row.payers_omitted == max(0, len(mine) - 3)
        assert len(row.invoice_list) + row.invoices_omitted == scored[assignor].invoices
        assert (row.liq_band is None) == (not mine)
