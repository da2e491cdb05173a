"""Compare Spark and DuckDB results as multisets of rows."""

import math
from collections.abc import Callable
from functools import cache, partial
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ratebook.concurrency import run_concurrently
from ratebook.schemas import INPUT_TABLES


@cache
def _connection(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        path = Path(folder, f"{table}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the input tables in a folder."""
    return _connection(folder).sql(sql).to_arrow_table()


def assert_matches_sql(actual_df: DataFrame, folder: str, sql: str) -> None:
    """Assert that columns, types and rows match the SQL result, with a float tolerance for summation order."""
    actual, expected = actual_df.toArrow(), run_sql(folder, sql)
    shapes = [
        (table.column_names, table.schema.types, table.num_rows)
        for table in (actual, expected)
    ]
    assert shapes[0] == shapes[1], shapes
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        for index, (left, right) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            assert _values_match(left, right), (
                name,
                actual.slice(index, 1).to_pylist(),
                expected.slice(index, 1).to_pylist(),
            )


def assert_query_matches_sql(
    spark: SparkSession, query: Callable, sql: str, *folders: str
) -> None:
    """Run `assert_matches_sql` for a query on each input folder, concurrently to save time."""

    def check(folder: str) -> None:
        try:
            assert_matches_sql(query(spark, folder), folder, sql)
        except Exception as error:
            error.add_note(f"with the tables in {folder}")
            raise

    run_concurrently(spark, *(partial(check, folder) for folder in folders))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, for comparison with `sort_rows(expected)`."""
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def sort_rows(rows) -> list:
    """Sort rows by their `repr`, which is null-safe."""
    return sorted(rows, key=repr)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
