"""Every job with reference SQL gives the same rows as DuckDB running that SQL on the raw tables."""

from __future__ import annotations

import pytest

import oracle
from fundrisk import jobs
from fundrisk.plans.reference_sql import REFERENCE_SQL

SCALES = ["odd", "sf0.001"]


@pytest.fixture(scope="module")
def connections(data_root):
    return {s: oracle.duck_connection(f"{data_root}/{s}") for s in SCALES}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, data_root, connections, scale, name):
    tables = f"{data_root}/{scale}"
    df = getattr(jobs, name)(spark, tables)
    got = [tuple(r) for r in df.collect()]
    want = oracle.duck_rows(connections[scale], REFERENCE_SQL[name], df.columns)
    problem = oracle.diff(got, want)
    assert problem is None, problem
