"""Jobs built on parsed pages, checked with SQL over the page counts, and approximate counts."""

from __future__ import annotations

import pytest

import oracle
from fundrisk import jobs
from fundrisk.plans import monthly_run
from fundrisk.plans import reference_sql as ref
from fundrisk.session import run_dir
from fundrisk.sources import sinks

SANCTIONS = ref.loaded_ctes("I", "IV") + """
, latest AS (SELECT * FROM l_i WHERE DT_COMPTC = (SELECT max(DT_COMPTC) FROM l_i))
SELECT i.CNPJ_FUNDO_CLASSE AS fund_id, i.DENOM_SOCIAL AS fund_name, i.DT_COMPTC AS period, i.CNPJ_ADMIN AS admin_id,
       i.ADMIN AS admin_name, v.TAB_IV_A_VL_PL AS net_assets, coalesce(c.case_count, 0) AS case_count,
       coalesce(c.lookup_status, 'missing') AS lookup_status
FROM latest i JOIN l_iv v ON v.CNPJ_FUNDO_CLASSE = i.CNPJ_FUNDO_CLASSE AND v.DT_COMPTC = i.DT_COMPTC
LEFT JOIN sanction_counts c ON c.admin_id = i.CNPJ_ADMIN"""

CASE_RANKING = f"""WITH s AS ({SANCTIONS})
SELECT admin_name, avg(case_count) AS mean_case_count,
       row_number() OVER (ORDER BY avg(case_count) DESC, admin_name NULLS LAST) AS rank FROM s GROUP BY admin_name"""

EXPOSURE = f"""WITH s AS ({SANCTIONS})
SELECT admin_id, admin_name, count(DISTINCT fund_id) AS funds, CAST(sum(net_assets) AS DECIMAL(19,4)) AS net_assets_sum,
       row_number() OVER (ORDER BY sum(net_assets) NULLS LAST, admin_id NULLS LAST, admin_name NULLS LAST) AS rank
FROM s GROUP BY admin_id, admin_name"""


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def setup(request, spark, data_root):
    tables = f"{data_root}/{request.param}"
    con = oracle.duck_connection(tables)
    counts = jobs.sanction_counts_from_pages(spark, tables).toPandas()
    con.register("sanction_counts", counts)
    return tables, con


@pytest.mark.parametrize("name,sql", [("administrator_sanctions", SANCTIONS), ("administrator_case_ranking", CASE_RANKING),
                                      ("administrator_exposure", EXPOSURE)])
def test_administrator_jobs_match_sql_over_page_counts(spark, setup, name, sql):
    tables, con = setup
    df = getattr(jobs, name)(spark, tables)
    problem = oracle.diff([tuple(r) for r in df.collect()], oracle.duck_rows(con, sql, df.columns))
    assert problem is None, problem


def test_fund_risk_profile_has_one_row_per_fund(spark, setup):
    tables, _ = setup
    profile = jobs.fund_risk_profile(spark, tables)
    ids = set()
    for name in ("administrator_sanctions", "sector_concentration", "assignor_concentration"):
        ids |= {r.fund_id for r in getattr(jobs, name)(spark, tables).select("fund_id").distinct().collect()}
    rows = profile.collect()
    assert len(rows) == len(ids) == len({r.fund_id for r in rows})
    sector = {r.fund_id: r for r in jobs.sector_concentration(spark, tables).collect()}
    for r in rows:
        if r.fund_id in sector and r.sector_hhi is not None:
            assert r.sector_band is not None


def test_approximate_payer_reach_is_within_five_percent(spark, data_root):
    tables = f"{data_root}/sf0.1"
    approx = {r.assignor_id: (r.payers_approx, r.invoices) for r in jobs.approx_payer_reach(spark, tables).collect()}
    exact = {r.assignor_id: (r.payers, r.invoices) for r in jobs.assignor_screening(spark, tables).collect()}
    assert set(approx) == set(exact)
    for k, (est, n) in approx.items():
        assert n == exact[k][1]
        assert abs(est - exact[k][0]) <= 0.05 * exact[k][0]


def test_report_refresh_publishes_what_the_jobs_return(spark, data_root):
    tables = f"{data_root}/sf0.001"
    base = run_dir(spark, "test-report-refresh")
    raws = jobs.refresh.raw_filing_tables(spark, tables)
    monthly_run.monthly_risk_run(spark, raws, jobs._manifest(spark, tables), jobs.read_table(spark, tables, "case_pages"),
                                 f"{base}/warehouse", f"{base}/scores").collect()
    summary = {r.dataset: r.row_count for r in monthly_run.report_refresh(spark, f"{base}/scores", f"{base}/reports").collect()}
    assert set(summary) == set(monthly_run.REPORT_BUILDERS)
    for name in ("rank_by_cash", "cash_detail", "latest_holder_changes", "administrator_exposure", "join_calendar"):
        published = [tuple(r) for r in sinks.read_published(spark, f"{base}/reports/{name}").collect()]
        direct = [tuple(r) for r in getattr(jobs, name)(spark, tables).collect()]
        assert oracle.diff(published, direct) is None, name
