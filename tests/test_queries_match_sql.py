"""Test that every deterministic query matches its DuckDB reference SQL on standard and edge-case data."""

import inspect

import duckdb
import pytest

from ballspark.queries.catalog import all_queries
from ballspark.sources.tables import SCHEMAS, get_table_path
from tests.helpers import assert_rows_equal
from tests.odd_tables import write_edge_case_tables

QUERIES = all_queries()
SQL_BY_QUERY = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module", params=["ordinary", "odd"])
def folder(request, spark, data_dir, tmp_path_factory):
    if request.param == "ordinary":
        return f"{data_dir}/sf0.001"
    edge_case_dir = str(tmp_path_factory.mktemp("odd"))
    write_edge_case_tables(edge_case_dir)
    return edge_case_dir


@pytest.fixture(scope="module")
def database(folder):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(get_table_path(folder, table)).create_view(table)
        yield connection


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, folder, database, name):
    result_df = QUERIES[name](spark, folder)
    expected = database.sql(SQL_BY_QUERY[name])
    assert result_df.columns == expected.columns
    assert_rows_equal(result_df, expected.fetchall())
