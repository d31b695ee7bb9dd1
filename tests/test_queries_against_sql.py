"""Check that each Spark query with a DuckDB reference query returns identical results."""

from __future__ import annotations

from importlib import import_module
from importlib.resources import files
from pkgutil import iter_modules

import pytest

from tests.helpers import assert_same_rows, run_duckdb_query
from tillwire import queries
from tillwire.queries.common import load_duckdb_sql

QUERY_NAMES = sorted(
    path.name.removesuffix(".sql")
    for path in (files(queries) / "sql").iterdir()
    if path.is_file()
)
QUERY_MODULES = [
    import_module(f"{queries.__name__}.{module.name}")
    for module in iter_modules(queries.__path__)
]


def assert_query_matches_sql(spark, folder: str, name: str) -> None:
    query = next(
        func
        for module in QUERY_MODULES
        if (func := getattr(module, name, None)) and func.__module__ == module.__name__
    )
    actual = query(spark, folder)
    expected = run_duckdb_query(folder, load_duckdb_sql(name))
    assert expected, "the tables give this query nothing to find"
    assert actual.columns == list(expected[0])
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_query_matches_sql_on_typical_data(spark, chain, name):
    assert_query_matches_sql(spark, chain, name)


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_query_matches_sql_on_edge_cases_across_blocks(
    spark, odd_chain, as_on_a_cluster, name
):
    assert_query_matches_sql(spark, odd_chain, name)
