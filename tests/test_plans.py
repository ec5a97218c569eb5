"""Plan shape: Python runs only where files or pages are parsed, and scans read only what they need."""

from __future__ import annotations

import pytest

from fundrisk import jobs

PYTHON_NODES = ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "PythonUDF")
JVM_ONLY = [
    "cash_protection", "short_term_liquidity", "long_term_exposure", "performance_adherence", "sector_concentration",
    "assignor_concentration", "subordination", "holder_retention", "sector_exposures", "filing_rejects",
    "filing_load_counts", "payer_master", "enriched_invoices", "invoice_delay", "payer_verdicts",
    "payer_liquidity_bands", "approx_payer_reach", "overdue_aging", "cross_filter", "fund_monthly_panel",
]


def _plan(capsys, df) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_workers(spark, data_root, capsys, name):
    plan = _plan(capsys, getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert not [n for n in PYTHON_NODES if n in plan], plan


def test_page_parsing_is_the_only_python_in_sanctions(spark, data_root, capsys):
    plan = _plan(capsys, jobs.administrator_sanctions(spark, f"{data_root}/sf0.001"))
    assert "MapInPandas" in plan and "ArrowEvalPython" not in plan


def test_scans_read_only_the_needed_columns(spark, data_root, capsys):
    plan = _plan(capsys, jobs.cash_protection(spark, f"{data_root}/sf0.001"))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    filing = [s for s in schemas if "TAB_I1_VL_DISP" in s]
    assert filing and all("TAB_I2B12_PR_CEDENTE_1" not in s and "ADMIN" not in s for s in filing)
    invoices = _plan(capsys, jobs.approx_payer_reach(spark, f"{data_root}/sf0.001"))
    assert "vlr_nominal" not in invoices and "IsNotNull(id_beneficiario)" in invoices
