"""The same comparison over the small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from chainweave.plans import jobs, reference_sql, reference_sql_names

from oracle import assert_same_rows, duckdb_over


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duckdb_over(odd_dir)


@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, name):
    job = getattr(jobs, f"{name}_job")
    assert_same_rows(job(spark, odd_dir), duck_odd, reference_sql(name))
