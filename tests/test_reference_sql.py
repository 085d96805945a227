"""Each job that has reference SQL returns the same rows as that SQL run by DuckDB."""

from __future__ import annotations

import pytest

from chainweave.plans import jobs, reference_sql, reference_sql_names

from oracle import assert_same_rows, duckdb_over


@pytest.fixture(scope="module")
def duck(sf_mid):
    return duckdb_over(sf_mid)


@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, sf_mid, duck, name):
    job = getattr(jobs, f"{name}_job")
    n = assert_same_rows(job(spark, sf_mid), duck, reference_sql(name))
    assert n >= 0
