"""Tests for tables derived from feed deliveries: conversion failure reports, incremental refreshes and merges."""

from functools import partial
from itertools import permutations

from ratebook.operators import flatten
from ratebook.operators.history import to_rate_offers
from ratebook.plans import analytics_tables
from ratebook.plans.current_rates import merge_offers
from ratebook.plans.refresh import refresh_derived_tables
from tests.compare import collect_sorted_rows
from tests.faults import check_after_every_crash
from tests.samples import (
    FEBRUARY,
    JANUARY,
    MARCH,
    make_input_df,
    npi,
    provider_row,
    rate,
)

OLD_RATES = [rate("1", ["old", "joins_later"], delivered_at=FEBRUARY)]
OLD_PROVIDERS = [provider_row("old", [npi(1)])]
# Late-arriving data: delivered before OLD_RATES but loaded after them.
NEW_RATES = [
    rate(
        "2",
        ["old", "joins_later"],
        feed_file="north/rates/late.csv",
        service_code="[11,22]",
    )
]
NEW_PROVIDERS = [provider_row("joins_later", [npi(2), npi(3)], delivered_at=MARCH)]


def refresh(warehouse, rates, providers) -> int:
    raw_dfs = make_input_df(warehouse.spark, "raw_rates", rates), make_input_df(
        warehouse.spark, "raw_providers", providers
    )
    return refresh_derived_tables(warehouse, *raw_dfs)


def derived_rows(warehouse) -> dict[str, list]:
    return {
        table: collect_sorted_rows(warehouse.read(table))
        for table in analytics_tables.DERIVED_TABLES
    }


def test_refresh_retried_after_crash_matches_full_rebuild(spark, warehouse):
    build = partial(refresh, rates=OLD_RATES, providers=OLD_PROVIDERS)
    update = partial(
        refresh, rates=OLD_RATES + NEW_RATES, providers=OLD_PROVIDERS + NEW_PROVIDERS
    )
    update(warehouse)
    expected = derived_rows(warehouse)
    assert len(expected["flattened_rates"]) == 6

    def retry_and_verify(crashed_warehouse) -> None:
        assert [update(crashed_warehouse), update(crashed_warehouse)] == [2, 0]
        assert derived_rows(crashed_warehouse) == expected

    check_after_every_crash(spark, update, retry_and_verify, prepare=build)


def test_refresh_after_rebuild_adds_no_duplicates(spark, warehouse):
    refresh(warehouse, OLD_RATES, OLD_PROVIDERS)
    expected = collect_sorted_rows(
        analytics_tables.build_rates(
            warehouse, make_input_df(spark, "raw_rates", OLD_RATES + NEW_RATES)
        )
    )
    refresh(warehouse, OLD_RATES + NEW_RATES, OLD_PROVIDERS)
    assert collect_sorted_rows(warehouse.read("rates")) == expected


def test_merge_is_order_independent_and_idempotent(spark, warehouse):
    deliveries = [
        [
            rate("5", delivered_at=JANUARY),
            rate("1", ["dropped_later"], billing_class=None),
        ],
        [rate("7", delivered_at=FEBRUARY)],
        [rate("9", delivered_at=MARCH), rate("8", delivered_at=MARCH)],
    ]
    for batches in permutations(
        to_rate_offers(make_input_df(spark, "raw_rates", rows)) for rows in deliveries
    ):
        warehouse.create("current_rates", batches[0].schema)
        for offers_df in (*batches, batches[0]):
            current_df = merge_offers(warehouse, offers_df)
        assert collect_sorted_rows(
            current_df,
            "provider_group_id",
            "negotiated_rate",
            "delivered_at",
            "first_delivered_at",
        ) == [
            ("1.1", 8, MARCH, JANUARY),
            ("dropped_later", 1, JANUARY, JANUARY),
        ]


def test_merge_rewrites_only_affected_payer_files(spark, warehouse):
    south_rate = rate(feed_file="south/rates/a.csv")
    before_df = merge_offers(
        warehouse,
        to_rate_offers(make_input_df(spark, "raw_rates", [rate(), south_rate])),
    )
    after_df = merge_offers(
        warehouse,
        to_rate_offers(
            make_input_df(spark, "raw_rates", [rate("7", delivered_at=MARCH)])
        ),
    )
    (old_north, old_south), (new_north, new_south) = (
        collect_sorted_rows(df, "feed_folder", "_metadata.file_path")
        for df in (before_df, after_df)
    )
    assert new_south == old_south and new_north != old_north
    assert collect_sorted_rows(after_df, "feed_folder", "negotiated_rate") == [
        ("north", 7),
        ("south", 100),
    ]


def test_builds_report_conversion_failures(spark, warehouse):
    raw_rates = [
        rate(),
        rate("N/A", expiration_date="open"),
        rate("1e9", service_code="11;22"),
        rate(None),
    ]
    rows_before = collect_sorted_rows(
        analytics_tables.build_rates(
            warehouse, make_input_df(spark, "raw_rates", raw_rates)
        )
    )
    expanded_df = analytics_tables.build_rates_expanded(warehouse)
    assert collect_sorted_rows(
        warehouse.read("unconverted_values"), "bad_value", "reason"
    ) == [
        ("1e9", "too_large"),
        ("N/A", "not_a_number"),
        ("open", "not_a_date"),
    ]
    assert collect_sorted_rows(
        warehouse.read("unparsed_service_codes"), "bad_value", "row_count"
    ) == [("11;22", 1)]
    assert (
        collect_sorted_rows(expanded_df, "service_code_array", "service_code")
        == [(["11"], "11")] * 3
    )
    assert collect_sorted_rows(
        flatten.explode_rates_by_service_code(
            analytics_tables.parse_service_codes(warehouse)
        )
    ) == collect_sorted_rows(expanded_df)
    assert collect_sorted_rows(warehouse.read("rates")) == rows_before
