"""Tests that every named query with reference SQL matches the result of running that SQL in DuckDB."""

import pytest

from tests.comparison import assert_matches_sql
from tripatlas.queries.catalog import all_queries
from tripatlas.session import BROADCAST_BYTES, HOT_KEY_ROWS, LINES_PER_CHUNK

QUERIES = [pytest.param(query, id=name) for name, query in all_queries().items()]
WITH_SQL = [
    pytest.param(query, id=name) for name, query in all_queries().items() if query.sql
]


@pytest.mark.parametrize("query", WITH_SQL)
def test_matches_sql_on_city_data(spark, tiny_dir, query):
    assert_matches_sql(query.run(spark, tiny_dir), query.sql, tiny_dir)


@pytest.mark.parametrize("query", WITH_SQL)
def test_matches_sql_on_edge_cases_with_large_data_plans(
    spark, odd_dir, configure, query
):
    configure(BROADCAST_BYTES.name, -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(HOT_KEY_ROWS.name, 3)
    configure(LINES_PER_CHUNK.name, 20)
    assert_matches_sql(query.run(spark, odd_dir), query.sql, odd_dir)


@pytest.mark.parametrize("query", QUERIES)
def test_handles_empty_tables(spark, empty_dir, query):
    result = query.run(spark, empty_dir)
    if query.sql:
        assert_matches_sql(result, query.sql, empty_dir)
    else:
        assert result.collect() == []
