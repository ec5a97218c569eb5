"""Jobs that write: refresh reruns, month replacement, publishing, and stream restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fundrisk import jobs
from fundrisk.plans import maintenance, monthly_run, refresh
from fundrisk.session import run_dir
from fundrisk.sources import sinks
from fundrisk.sources.tables import read_table
from fundrisk.streaming import filings_stream, portfolio_stream


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_refresh_rerun_gives_identical_tables(spark, small):
    raws = refresh.raw_filing_tables(spark, small)
    manifest = read_table(spark, small, "archive_manifest")
    warehouse = run_dir(spark, "test-warehouse")
    first = _rows(refresh.refresh_filings(spark, raws, manifest, warehouse))
    before = {c: _rows(refresh.stored_filing_table(spark, warehouse, c)) for c in raws}
    second = _rows(refresh.refresh_filings(spark, raws, manifest, warehouse))
    after = {c: _rows(refresh.stored_filing_table(spark, warehouse, c)) for c in raws}
    assert first == second and before == after
    loaded = _rows(refresh.loaded_rows(raws["I"], manifest))
    assert _rows(refresh.stored_filing_table(spark, warehouse, "I")) == loaded
    rejects = refresh.all_rejects(raws, manifest).count()
    counts = refresh.refresh_counts(raws, manifest).agg(F.sum("rows_loaded"), F.sum("rows_rejected")).first()
    total_loaded = sum(refresh.loaded_rows(df, manifest).count() for df in raws.values())
    assert (counts[0], counts[1]) == (total_loaded, rejects)


def test_refresh_keeps_months_without_new_rows_and_drops_expired(spark, small):
    manifest = read_table(spark, small, "archive_manifest")
    raw = read_table(spark, small, "filing_tab_iv")
    warehouse = run_dir(spark, "test-warehouse")
    refresh.refresh_filings(spark, {"IV": raw}, manifest, warehouse).collect()
    full = _rows(refresh.stored_filing_table(spark, warehouse, "IV"))
    without_june = raw.where(~F.col("source_member").endswith("202606.csv"))
    refresh.refresh_filings(spark, {"IV": without_june}, manifest, warehouse).collect()
    assert _rows(refresh.stored_filing_table(spark, warehouse, "IV")) == full
    later = refresh.refresh_filings(spark, {"IV": without_june}, manifest.union(
        spark.createDataFrame([("landing/fidc/inf_mensal_fidc_202607.zip", 1, dt.datetime(2026, 8, 10))], manifest.schema)
    ), warehouse, as_of="2026-08-10")
    later.collect()
    stored = refresh.stored_filing_table(spark, warehouse, "IV")
    assert stored.where(F.col("DT_COMPTC") < dt.date(2025, 8, 1)).count() == 0
    assert stored.count() > 0


def test_replace_period_is_idempotent_and_keeps_month_on_empty_batch(spark, small):
    target = jobs.loaded(spark, small, "IV")
    once = jobs.replace_period(spark, small)
    again = maintenance.replace_period(once, once.where(F.trunc("DT_COMPTC", "month") == dt.date(2026, 5, 1)), "2026-05")
    assert _rows(once) == _rows(again)
    empty = target.limit(0)
    assert _rows(maintenance.replace_period(target, empty, "2026-05")) == _rows(target)


def test_expire_keeps_undated_rows(spark):
    df = spark.createDataFrame([("a", "2024-06-30"), ("b", "2024-07-01"), ("c", None), ("d", "bad")], "CNPJ_FUNDO_CLASSE string, DT_COMPTC string")
    assert sorted(r[0] for r in maintenance.expire_old_periods(df, "2025-06").collect()) == ["b", "c", "d"]


def test_monthly_run_publishes_every_score_with_its_count(spark, small):
    summary = {r.score: r for r in jobs.monthly_risk_run(spark, small).collect()}
    assert set(summary) == set(monthly_run.SCORE_TABLES)
    assert summary["cash_protection"].row_count == jobs.cash_protection(spark, small).count()
    assert summary["holder_retention"].row_count == jobs.holder_retention(spark, small).count()


def _split_files(spark, df, out, parts):
    df.repartition(parts).write.parquet(out)
    return sorted(os.path.join(out, f) for f in os.listdir(out) if f.endswith(".parquet"))


def test_filing_stream_survives_a_restart(spark, small):
    base = run_dir(spark, "test-stream")
    raw = read_table(spark, small, "filing_tab_i")
    files = _split_files(spark, raw, f"{base}/all", 4)
    landing = f"{base}/landing"
    os.makedirs(landing)
    manifest = read_table(spark, small, "archive_manifest")
    for f in files[:2]:
        os.link(f, os.path.join(landing, os.path.basename(f)))
    for q in filings_stream.start_filing_ingest(spark, landing, raw.schema, "I", f"{base}/out"):
        q.awaitTermination()
    for f in files[2:]:
        os.link(f, os.path.join(landing, os.path.basename(f)))
    for q in filings_stream.start_filing_ingest(spark, landing, raw.schema, "I", f"{base}/out"):
        q.awaitTermination()
    assert _rows(filings_stream.loaded_table(spark, f"{base}/out", manifest)) == _rows(jobs.loaded(spark, small, "I"))
    assert filings_stream.rejects_table(spark, f"{base}/out", manifest).count() == refresh.rejected_rows(raw, "I", manifest).count()


def test_portfolio_stream_survives_a_restart(spark, small):
    base = run_dir(spark, "test-portfolio")
    inv = read_table(spark, small, "invoices")
    files = _split_files(spark, inv, f"{base}/all", 5)
    landing = f"{base}/landing"
    os.makedirs(landing)
    for f in files[:3]:
        os.link(f, os.path.join(landing, os.path.basename(f)))
    portfolio_stream.start_portfolio_stream(spark, landing, inv.schema, f"{base}/out").awaitTermination()
    for f in files[3:]:
        os.link(f, os.path.join(landing, os.path.basename(f)))
    portfolio_stream.start_portfolio_stream(spark, landing, inv.schema, f"{base}/out").awaitTermination()
    got = {r.assignor_id: r for r in portfolio_stream.portfolio_totals(spark, f"{base}/out").collect()}
    want = {r.assignor_id: r for r in jobs.assignor_screening(spark, small).collect()}
    assert set(got) == set(want)
    for k, r in want.items():
        assert (got[k].invoices, got[k].payers) == (r.invoices, r.payers)
        assert got[k].total_value == pytest.approx(r.total_value)
        assert got[k].paid_invoices == round(r.pct_paid * r.invoices / 100)


def test_replacing_a_stored_month_writes_only_that_month(spark, small):
    raws = refresh.raw_filing_tables(spark, small)
    manifest = read_table(spark, small, "archive_manifest")
    warehouse = run_dir(spark, "test-warehouse")
    refresh.refresh_filings(spark, {"IV": raws["IV"]}, manifest, warehouse).collect()
    before = sinks.current_months(spark, warehouse)["filing_tab_iv"]
    stored = refresh.stored_filing_table(spark, warehouse, "IV")
    batch = stored.where(F.trunc("DT_COMPTC", "month") == dt.date(2026, 5, 1)).limit(1)
    assert refresh.replace_stored_month(spark, warehouse, "IV", batch, "2026-05")
    after = sinks.current_months(spark, warehouse)["filing_tab_iv"]
    changed = {m for m in after if after[m] != before.get(m)}
    assert changed == {dt.date(2026, 5, 1)}
    assert refresh.stored_filing_table(spark, warehouse, "IV").where(F.trunc("DT_COMPTC", "month") == dt.date(2026, 5, 1)).count() == 1
    assert not refresh.replace_stored_month(spark, warehouse, "IV", batch.limit(0), "2026-05")
    assert refresh.expire_stored_months(spark, warehouse, dt.date(2026, 1, 1)) > 0
    assert refresh.stored_filing_table(spark, warehouse, "IV").where(F.col("DT_COMPTC") < dt.date(2026, 1, 1)).count() == 0


def test_an_empty_table_reads_with_its_columns(spark, small):
    manifest = read_table(spark, small, "archive_manifest")
    raw = read_table(spark, small, "filing_tab_ii").limit(0)
    warehouse = run_dir(spark, "test-warehouse")
    refresh.refresh_filings(spark, {"II": raw}, manifest, warehouse).collect()
    empty = refresh.stored_filing_table(spark, warehouse, "II")
    assert empty.count() == 0 and "TAB_II_A_VL_INDUST" in empty.columns


def test_filing_stream_keeps_months_outside_the_window(spark, data_root, tmp_path):
    """The window moves between two runs of one stream; each reading equals the refresh at that time."""
    from fundrisk.sources.tables import read_table

    tables = f"{data_root}/sf0.001"
    raw, manifest = read_table(spark, tables, "filing_tab_i"), read_table(spark, tables, "archive_manifest")
    raw.write.parquet(f"{tmp_path}/landing")
    for as_of in ("2026-03-15", "2026-12-31"):
        got = filings_stream.run_filing_ingest(spark, f"{tmp_path}/landing", raw.schema, "I", manifest, f"{tmp_path}/out", as_of)
        want = refresh.loaded_rows(raw, manifest, as_of)
        assert _rows(got) == _rows(want.select(got.columns)) and want.count() > 0
