"""Tests that every job with an equivalent SQL statement returns the same result as that statement."""

import pytest

from pricewright.cli import discover_jobs
from pricewright.plans import sql
from tests.compare import assert_tables_equal, run_job_sql

JOBS_WITH_SQL = [name for name in discover_jobs() if sql.has_statement(name)]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("folder", ["shop_dir", "sample_dir"])
def test_job_matches_sql_statement(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    expected = run_job_sql(data_dir, name)
    assert expected.num_rows > 0
    assert_tables_equal(discover_jobs()[name](spark, data_dir), expected)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_statement_on_empty_input(spark, empty_dir, name):
    assert_tables_equal(
        discover_jobs()[name](spark, empty_dir), run_job_sql(empty_dir, name)
    )
