"""Test that jobs with a SQL equivalent match DuckDB and that the rest accept empty tables."""

import pytest

from tests.sql_comparison import assert_matches_sql
from tillbook.queries.catalog import discover_jobs
from tillbook.queries.plain_sql import load_sql_statements

JOBS = discover_jobs()
STATEMENTS = load_sql_statements()
FORBIDDEN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


def check(spark, job_name: str, data_dir: str) -> None:
    result_df = JOBS[job_name](spark, data_dir)
    assert_matches_sql(result_df, data_dir, STATEMENTS[job_name])
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in FORBIDDEN_OPERATORS if operator in plan]


@pytest.mark.parametrize("name", ["quarantine_bad_rows", "not_null_violations"])
def test_job_matches_sql_with_unparseable_date(spark, unreadable_data, name):
    check(spark, name, unreadable_data)


@pytest.mark.parametrize("name", sorted(JOBS.keys() - STATEMENTS.keys()))
def test_job_without_sql_handles_empty_tables(spark, empty_data, name):
    JOBS[name](spark, empty_data).collect()
