"""Compare each query with its equivalent SQL on realistic, edge-case and empty tables."""

import pytest

from dosetally.catalog import all_queries, equivalent_sql
from dosetally.workspace import run_concurrently
from tests.support import assert_same_table, run_duckdb_query

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if equivalent_sql(query)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(spark, folders, name):
    sql = equivalent_sql(QUERIES[name])
    is_ordered = sql.splitlines()[-1].startswith("ORDER BY")

    def assert_matches_sql(dataset):
        expected = run_duckdb_query(folders[dataset], sql)
        assert expected.num_rows > 0 or dataset == "empty"
        assert_same_table(
            QUERIES[name](spark, folders[dataset]).toArrow(), expected, is_ordered
        )

    run_concurrently(
        spark,
        lambda: assert_matches_sql("sf0.01"),
        lambda: assert_matches_sql("awkward"),
        lambda: assert_matches_sql("empty"),
    )


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_returns_no_rows_for_empty_tables(spark, folders, name):
    assert QUERIES[name](spark, folders["empty"]).collect() == []
