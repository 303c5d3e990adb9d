"""Every report with a DuckDB statement gives the same rows as that statement at sf0.01."""

from __future__ import annotations

import pytest

from adpulse import jobs
from adpulse.plans.sql_text import render_for_job, sql_names
from tests.helpers import assert_same_rows, duckdb_rows, spark_rows


@pytest.mark.parametrize("name", sql_names())
def test_matches_duckdb(spark, sf001, name):
    job = getattr(jobs, name)
    sql = render_for_job(name, job)
    expected = duckdb_rows(sf001, sql)
    actual = spark_rows(job(spark, sf001))
    assert_same_rows(actual, expected, name)
