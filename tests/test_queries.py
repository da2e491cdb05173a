"""Tests that each built-in query with a reference SQL statement returns exactly the same results as that SQL."""

import importlib
import pkgutil

import pytest

import ratebook.queries
from ratebook.queries import averages, ingest_control
from tests.compare import assert_query_matches_sql

MODULES = [
    importlib.import_module(f"ratebook.queries.{module.name}")
    for module in pkgutil.iter_modules(ratebook.queries.__path__)
]
QUERIES_WITH_SQL = [
    pytest.param(query, getattr(module, f"{name.upper()}_SQL"), id=name)
    for module in MODULES
    for name, query in vars(module).items()
    if callable(query) and hasattr(module, f"{name.upper()}_SQL")
]


@pytest.mark.parametrize(("query", "sql"), QUERIES_WITH_SQL)
def test_query_matches_reference_sql(
    spark, medium_tables, odd_tables, empty_tables, query, sql
):
    assert_query_matches_sql(spark, query, sql, medium_tables, odd_tables, empty_tables)


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (averages.avg_rate_by_group, "avg_rate"),
        (averages.avg_rate_by_group_expanded, "avg_rate"),
        (averages.avg_rate_by_group_and_item, "avg_rate"),
        (ingest_control.segment_counts, "start_rec_num"),
    ],
)
def test_results_are_sorted_ascending_with_nulls_last(spark, tables, query, column):
    values = [row[column] for row in query(spark, tables).collect()]
    assert values == sorted(values, key=lambda value: (value is None, value))
