"""Jobs over a warehouse that earlier runs have filled, and over uploaded files."""

import datetime as dt

import pytest

from fundrisk import jobs
from fundrisk.plans import refresh
from fundrisk.session import run_dir
from fundrisk.sources import sinks


@pytest.fixture(scope="module")
def sf_small(data_root):
    return f"{data_root}/sf0.001"


def test_second_refresh_replaces_months_and_drops_expired_ones(spark, sf_small):
    warehouse = run_dir(spark, "test-warehouse")
    jobs.monthly_filing_refresh(spark, sf_small, "2026-05-31", warehouse).collect()
    before = sinks.current_months(spark, warehouse)["filing_tab_iv"]
    jobs.monthly_filing_refresh(spark, sf_small, "2026-06-30", warehouse).collect()
    after = sinks.current_months(spark, warehouse)["filing_tab_iv"]
    assert dt.date(2025, 6, 1) in before and dt.date(2025, 6, 1) not in after
    assert dt.date(2026, 6, 1) in after and after[dt.date(2026, 5, 1)] != before[dt.date(2026, 5, 1)]
    stored = refresh.stored_filing_table(spark, warehouse, "IV")
    fresh = jobs.loaded(spark, sf_small, "IV", "2026-06-30")
    assert stored.exceptAll(fresh).isEmpty() and fresh.exceptAll(stored).isEmpty()


def test_one_score_is_published_from_stored_months(spark, sf_small):
    base = run_dir(spark, "test-score")
    jobs.monthly_filing_refresh(spark, sf_small, warehouse=f"{base}/warehouse").collect()
    [row] = jobs.publish_score(spark, sf_small, "cash_protection", base).collect()
    published = sinks.read_published(spark, f"{base}/scores/cash_protection")
    assert row.row_count == published.count() == jobs.cash_protection(spark, sf_small).count() > 0
    with pytest.raises(ValueError, match="unknown score"):
        jobs.publish_score(spark, sf_small, "no_such_score", base)


def test_uploaded_files_give_the_screening_of_the_same_tables(spark, sf_small):
    folder = run_dir(spark, "test-uploads")
    invoices = spark.read.parquet(f"{sf_small}/invoices.parquet")
    payers = spark.read.parquet(f"{sf_small}/payers.parquet").orderBy("line_no").drop("line_no")
    options = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    invoices.select(*reversed(invoices.columns)).write.options(sep=";", **options).csv(f"{folder}/invoices")
    payers.coalesce(1).write.options(**options).csv(f"{folder}/payers")
    uploaded = jobs.screen_uploads(spark, [f"{folder}/invoices"], f"{folder}/payers")
    assert uploaded.drop("breaches").collect() == jobs.assignor_screening(spark, sf_small).collect()
    rows = uploaded.collect()
    assert any(r.alert for r in rows) and all(r.alert == bool(r.breaches) for r in rows)
    assert all(("inad" in r.breaches) == (r.alert and round(r.inad, 9) > 0.2) for r in rows)
