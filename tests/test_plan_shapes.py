"""Tests for the physical plan properties that let queries scale to large, skewed tables."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, explode, lit, md5, sequence, spark_partition_id

from ratebook.operators import flatten
from ratebook.plans.analytics_tables import build_rates
from ratebook.plans.price_lookups import build_clustered_tables
from ratebook.queries import (
    averages,
    benchmarks,
    history,
    ingest_control,
    lookups,
    networks,
    quality,
    staged,
)
from ratebook.sources.tables import read_table
from tests.compare import collect_sorted_rows
from tests.samples import make_input_df, npi, provider_row, rate


@pytest.fixture
def without_broadcasts(spark):
    """Return a session with automatic broadcast joins disabled, to simulate planning for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        averages.avg_rate_by_group,
        averages.avg_rate_by_payer,
        averages.avg_rate_by_group_expanded,
        averages.avg_rate_for_code,
        lookups.compare_provider_prices,
        lookups.compare_service_prices,
        lookups.rates_for_group_and_code,
    ],
)
def test_billing_code_filter_is_pushed_down(spark, small_tables, plan_of, query):
    assert re.search(
        r"PushedFilters: .*EqualTo\(billing_code,", plan_of(query(spark, small_tables))
    )


@pytest.mark.parametrize(
    "query",
    [
        averages.avg_rate_by_file,
        staged.rate_segments,
        staged.negotiated_prices,
        networks.bundle_vs_components,
        benchmarks.price_summary_both_routes,
        ingest_control.reconcile_segment_counts,
    ],
)
def test_unused_nested_provider_groups_are_pruned(spark, small_tables, plan_of, query):
    assert not re.search(
        r"ReadSchema: .*provider_groups", plan_of(query(spark, small_tables))
    )


@pytest.mark.parametrize(
    "query",
    [
        averages.avg_rate_by_grain,
        benchmarks.code_price_benchmarks,
        benchmarks.cheapest_groups_per_code,
        benchmarks.rate_outliers,
        benchmarks.payer_gaps_by_npi,
        benchmarks.tin_price_index,
        history.rate_changes,
        ingest_control.running_steps,
        ingest_control.unfinished_ranges,
        quality.conflicting_rates,
        quality.rejected_feed_records,
        staged.negotiated_prices,
    ],
)
def test_plan_avoids_forced_broadcasts_single_partitions_and_python_udfs(
    without_broadcasts, small_tables, plan_of, monkeypatch, query
):
    def explain_and_write(df):
        df.explain("formatted")
        return DataFrameWriter(df)

    monkeypatch.setattr(
        type(without_broadcasts.range(0)), "write", property(explain_and_write)
    )
    all_plans = plan_of(query(without_broadcasts, small_tables))
    assert not re.search(
        "Broadcast|CartesianProduct|SinglePartition|Python|InArrow|collect_list|percentile",
        all_plans,
    )


def test_cheapest_groups_applies_partial_limit_before_shuffle(
    spark, small_tables, plan_of
):
    assert re.search(
        r"row_number\(\), 5, Partial",
        plan_of(benchmarks.cheapest_groups_per_code(spark, small_tables)),
    )


@pytest.mark.parametrize(
    "query", [averages.avg_rate_by_file, lookups.prices_for_code_and_npi]
)
def test_billing_code_filter_is_pushed_down_to_chunk_scan(
    spark, small_tables, plan_of, query
):
    assert re.search(
        r"PushedFilters: .*StringContains\(file_path,/36905",
        plan_of(query(spark, small_tables)),
    )


def test_clustering_enables_data_skipping_for_lookups(spark, warehouse, medium_tables):
    def get_scanned_fraction(table: str, column: str, value: str) -> float:
        filtered_df = warehouse.read(table).filter(col(column) == value)
        assert filtered_df.collect()
        scan_node = (
            filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        )
        return (
            scan_node.metrics().apply("numOutputRows").value()
            / warehouse.read(table).count()
        )

    raw_rates_df, raw_providers_df = (
        read_table(spark, medium_tables, name)
        for name in ("raw_rates", "raw_providers")
    )
    build_rates(warehouse, raw_rates_df)
    assert get_scanned_fraction("rates", "billing_code", "35601") > 0.9
    build_clustered_tables(warehouse, raw_rates_df, raw_providers_df)
    assert get_scanned_fraction("rates", "billing_code", "35601") < 0.3
    assert get_scanned_fraction("rates_expanded", "billing_code", "35601") < 0.35
    assert get_scanned_fraction("providers", "npi", "9000000001") < 0.3


def make_single_group_feeds(spark, num_prices: int, num_npis: int):
    """Build skewed raw rate and provider DataFrames in which a single group has all prices and NPIs."""
    rates_df = make_input_df(spark, "raw_rates", [rate()]).withColumn(
        "name", explode(sequence(lit(1), lit(num_prices)))
    )
    providers_df = make_input_df(
        spark,
        "raw_providers",
        [provider_row("1.1", [npi(number) for number in range(num_npis)])],
    )
    return (
        rates_df.withColumn("name", md5(col("name").cast("string"))).repartition(8),
        providers_df,
    )


@pytest.mark.parametrize(
    ("prices", "npis"), [(40_000, 3), (20, 20_000)], ids=["many_prices", "many_npis"]
)
def test_skewed_group_is_spread_across_partitions(without_broadcasts, prices, npis):
    for setting, value in {
        "skewJoin.skewedPartitionThresholdInBytes": "10k",
        "advisoryPartitionSizeInBytes": "10k",
        "coalescePartitions.minPartitionSize": "1k",
    }.items():
        without_broadcasts.conf.set(f"spark.sql.adaptive.{setting}", value)
    flattened_df = flatten.flattened_rates(
        *make_single_group_feeds(without_broadcasts, prices, npis)
    )
    rows_per_partition = Counter(
        flattened_df.select("name", spark_partition_id().alias("task"))
        .toArrow()["task"]
        .to_pylist()
    )
    assert (
        rows_per_partition.total() == prices * npis
        and max(rows_per_partition.values()) < prices * npis / 3
    )


@pytest.mark.parametrize("beginnings", [(10, 1000), (10,)])
def test_preview_finds_matches_at_end_of_input(spark, monkeypatch, plan_of, beginnings):
    monkeypatch.setattr(flatten, "_PREVIEW_PRICES", beginnings)
    rates_df = make_input_df(
        spark, "raw_rates", [rate("1", ["unknown"])] * 500 + [rate("2")] * 3
    )
    preview_df = flatten.preview_flattened_rates(
        rates_df, make_single_group_feeds(spark, 1, 2)[1], 5
    )
    assert collect_sorted_rows(preview_df, "negotiated_rate") == [("2",)] * 5
    assert len(beginnings) == 1 or "Aggregate" not in plan_of(preview_df)
