"""Tests that jobs with a SQL equivalent match their reference query exactly."""

import pytest

from nextbuy.plans import (
    incremental,
    incremental_sql,
    scoring,
    scoring_sql,
)
from tests.support import assert_matches_sql

SQL_CASES_IGNORING_RUN_TIMESTAMP = [
    (scoring.score_customers, scoring_sql.CUSTOMER_SCORES),
    (incremental.rescore_changed_customers, incremental_sql.RESCORED_PREDICTIONS),
]


def parametrize_jobs(cases):
    return pytest.mark.parametrize(
        ("job", "sql"), cases, ids=[job.__name__ for job, _ in cases]
    )


@parametrize_jobs(SQL_CASES_IGNORING_RUN_TIMESTAMP)
def test_job_matches_sql_ignoring_run_timestamp(
    spark, awkward_tables, as_if_large, job, sql
):
    assert_matches_sql(
        job(spark, awkward_tables).drop("scored_at"), sql, awkward_tables
    )
