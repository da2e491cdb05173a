"""Tests for clustering the expanded rate table used in analyst sessions."""

from itertools import pairwise

from pyspark.sql import functions as F

from ratebook.plans.price_lookups import build_clustered_tables
from ratebook.sources.tables import read_table


def test_expanded_table_is_clustered_without_extra_shuffle(
    spark, warehouse, small_tables, monkeypatch
):
    plans, original_replace = {}, warehouse.replace

    def capture_plan(table, df):
        plans[table] = df._jdf.queryExecution().executedPlan().toString()
        return original_replace(table, df)

    monkeypatch.setattr(warehouse, "replace", capture_plan)
    monkeypatch.setattr("ratebook.plans.table_changes.FEWEST_CLUSTERED_FILES", 24)
    raw_dfs = (
        read_table(spark, small_tables, name) for name in ("raw_rates", "raw_providers")
    )
    build_clustered_tables(warehouse, *raw_dfs)
    assert "Exchange" not in plans["rates_expanded"]
    by_file = warehouse.read("rates_expanded").groupBy("_metadata.file_name")
    code_ranges = sorted(
        row[1:]
        for row in by_file.agg(F.min("billing_code"), F.max("billing_code"))
        .dropna()
        .collect()
    )
    assert len(code_ranges) > 16 and all(
        lower[1] <= upper[0] for lower, upper in pairwise(code_ranges)
    )
