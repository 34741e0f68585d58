"""Test that every query with a SQL equivalent returns the same columns, types and rows as DuckDB."""

import pytest

from overstrata.plans import ingest, insights, jobs, kpis, portfolio, quality, reports
from tests.support import assert_matches_sql, get_queries_with_sql

QUERIES = {
    name: query_and_sql
    for module in (reports, kpis, insights, quality, ingest, portfolio, jobs)
    for name, query_and_sql in get_queries_with_sql(module).items()
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, data_dir, name):
    query, sql = QUERIES[name]
    assert_matches_sql(query(spark, data_dir), sql, data_dir)
