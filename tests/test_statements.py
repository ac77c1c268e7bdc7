"""Tests that queries with reference SQL return the same results as that SQL in DuckDB."""

import pytest

from milepost.plans import sql
from milepost.plans.catalog import named_queries
from milepost.streaming import replay
from tests.support import assert_same_table, run_sql

QUERIES_WITH_SQL = [name for name in named_queries() if sql.has_statement(name)]


def assert_matches_sql(spark, data_dir, name):
    expected = run_sql(data_dir, sql.load_statement(name))
    assert expected.num_rows > 0
    assert_same_table(named_queries()[name](spark, data_dir).toArrow(), expected)


@pytest.mark.parametrize("name", ["all_answers", "answers_from_files", "jam_clusters"])
def test_query_matches_sql_on_recorded_traffic(spark, recorded_dir, name):
    assert_matches_sql(spark, recorded_dir, name)
