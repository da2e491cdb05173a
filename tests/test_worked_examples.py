"""Check query handling of nulls, duplicates and ties against hand-computed results. All input is synthetic."""

import json
from datetime import date
from decimal import Decimal

import pytest

from ratebook.queries import (
    averages,
    benchmarks,
    history,
    ingest_control,
    lookups,
    quality,
    table_builds,
)
from tests.compare import sort_rows, collect_sorted_rows
from tests.samples import (
    FEBRUARY,
    JANUARY,
    JUNE,
    MARCH,
    chunk,
    control_row,
    group,
    npi,
    price,
    provider_row,
    rate,
    record,
    step,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, *args, **tables: query(
        spark, write_tables(tmp_path, tables), *args
    )


def test_group_averages_count_duplicates_and_sort_null_averages_last(run):
    rates = [
        rate("10", ["305.77", "305.77", "305.770"]),
        rate("1.005", ["305.77", None]),
        rate("-4", ["305.770"]),
        rate("N/A", ["305.77", "junk"]),
        rate("100000000", ["junk"]),
        rate("5", []),
        rate("5", None),
        rate("7", ["305.77"], code="35606 "),
    ]
    expected = [(None, 1.01), ("305.770", 3), ("305.77", 2101 / 300), ("junk", None)]
    assert run(averages.avg_rate_by_group, raw_rates=rates).collect() == expected


def test_provider_comparisons_fan_out_duplicates_and_never_match_null_ids(run):
    rates = [
        rate(
            "2.345",
            ["1.1", "1.1", "1.10", None],
            code="35601",
            expiration_date="2026-02-30",
        ),
        rate("9"),
    ]
    providers = [
        provider_row("1.1", [npi(1), npi(1), npi(7), None]),
        provider_row("1.1", [npi(2)]),
        provider_row(None, [npi(1)]),
    ]
    result_df = run(
        lookups.compare_provider_prices, raw_rates=rates, raw_providers=providers
    )
    expected = [
        ("1.1", npi(number), Decimal("2.35"), None) for number in (1, 1, 1, 1, 2, 2)
    ]
    assert (
        collect_sorted_rows(
            result_df, "provider_group_id", "npi", "negotiated_rate", "expiration_date"
        )
        == expected
    )


def test_service_comparisons_keep_null_and_duplicate_service_codes_unless_filtered_out(
    run,
):
    service_codes_by_amount = {
        "1": '["22", 22, null]',
        "2": "11",
        "3": "[]",
        "4": None,
        "5": "[22",
    }
    billing_codes = ("35601", "4004F")
    rates = [
        rate(amount, code=code, service_code=text)
        for amount, text in service_codes_by_amount.items()
        for code in billing_codes
    ]
    result_df = run(
        lookups.compare_service_prices,
        raw_rates=rates,
        raw_providers=[provider_row("1.1", [npi(1), npi(3)])],
    )
    assert collect_sorted_rows(
        result_df, "billing_code", "npi", "negotiated_rate", "service_code"
    ) == [
        *[("35601", npi(1), 1, "22")] * 2,
        ("35601", npi(1), 1, None),
        ("35601", npi(1), 2, "11"),
        *[("4004F", npi(3), 1, "22")] * 2,
    ]


def test_running_steps_match_range_names_by_substring(run):
    log = [
        step("X.PART_10", 0, None),
        step("X.PART_1", 0, 5),
        step(None, 0, None),
        step("PART_1", 0, None, None, "b"),
    ]
    ranges = [
        control_row(assigned_task_name=name)
        for name in ("part_1", "part_10", "part_10", "part%", "p_rt", None)
    ]
    result_df = run(ingest_control.running_steps, task_log=log, task_ranges=ranges)
    expected = [("X.PART_10", name) for name in ("part_1", "part_10", "part_10")]
    assert collect_sorted_rows(result_df, "task_name", "assigned_task_name") == expected


def test_failed_range_is_detected_when_status_json_has_duplicate_keys(run):
    statuses = {
        "X.PART_1": '{"Parsing_error": "boom", "a": 1, "a": 1}',
        "X.PART_2": '{"a": 1, "a": 1}',
    }
    log = [step(name, 0, 5, status) for name, status in statuses.items()]
    ranges = [
        control_row(assigned_task_name=name, from_idx=0, to_idx=0)
        for name in ("part_1", "part_2")
    ]
    result_df = run(ingest_control.unfinished_ranges, task_log=log, task_ranges=ranges)
    assert collect_sorted_rows(result_df, "assigned_task_name") == [("part_1",)]


def test_null_metrics_weight_by_flattened_rows_and_count_only_sql_nulls(run):
    rates = [
        rate(groups=["1.1", "1.1"], billing_code_type=None, service_code=""),
        rate(billing_code_type="", service_code="null"),
        rate(service_code=None),
        rate(groups=[None, "unknown"], billing_code_type=None, service_code="[]"),
    ]
    providers = [
        provider_row("1.1", [npi(1), None]),
        provider_row("1.1", [npi(1)]),
        provider_row(None, [npi(2)]),
    ]
    assert collect_sorted_rows(
        run(quality.null_metrics, raw_rates=rates, raw_providers=providers)
    ) == [
        ("flattened_rates", "billing_code_type", 12, 6, 50),
        ("raw_rates", "service_code", 4, 1, 25),
    ]


def test_rate_changes_compare_the_lowest_rates_of_successive_deliveries(run):
    deliveries = [
        (JUNE, "6"),
        (JANUARY, "0"),
        (FEBRUARY, "9"),
        (FEBRUARY, "8"),
        (MARCH, "8.00"),
        (MARCH, "junk"),
    ]
    rates = [
        rate(amount, ["1.1", None], billing_class=None, delivered_at=ts)
        for ts, amount in deliveries * 2
    ]
    result_df = run(history.rate_changes, raw_rates=rates)
    assert collect_sorted_rows(
        result_df,
        "previous_delivered_at",
        "delivered_at",
        "old_rate",
        "new_rate",
        "change_percent",
    ) == [
        (JANUARY, FEBRUARY, 0, 8, None),
        (MARCH, JUNE, 8, 6, -25),
    ]


def test_roster_period_ends_at_first_roster_without_provider(run):
    rosters = [
        (JUNE, ["a"]),
        (JANUARY, ["a", "b", None]),
        (FEBRUARY, ["a", "a"]),
        (FEBRUARY, ["c"]),
        (MARCH, None),
    ]
    providers = [
        provider_row(group_id, npis, delivered_at=ts)
        for ts, npis in rosters
        for group_id in ("1.1", None)
    ]
    assert collect_sorted_rows(
        run(history.provider_roster_history, raw_providers=providers)
    ) == [
        ("1.1", "a", JANUARY, MARCH),
        ("1.1", "a", JUNE, None),
        ("1.1", "b", JANUARY, FEBRUARY),
        ("1.1", "c", FEBRUARY, MARCH),
    ]


def test_effective_prices_never_fall_back_to_earlier_delivery_or_roster(run):
    rates = [
        rate("1", ["kept", "expired", "emptied"]),
        rate(
            "2", ["kept", "expired"], delivered_at=MARCH, expiration_date="2025-05-31"
        ),
        rate("3", ["kept"], delivered_at=MARCH, expiration_date="2025-06-01"),
        rate("4", ["kept", "second"], delivered_at=MARCH, expiration_date="junk"),
        rate("9", ["kept"], delivered_at=JUNE),
    ]
    providers = [
        provider_row(group_id, ["a", "a", None])
        for group_id in ("kept", "second", "expired", "emptied")
    ]
    providers += [
        provider_row("emptied", [], delivered_at=MARCH),
        provider_row("kept", ["late"], delivered_at=JUNE),
    ]
    result_df = run(
        history.npi_prices_in_force,
        date(2025, 6, 1),
        raw_rates=rates,
        raw_providers=providers,
    )
    assert collect_sorted_rows(result_df) == [
        ("north", "35606", "professional", "negotiated", "a", 2, 3, 4)
    ]


def test_outliers_require_over_tenfold_deviation_from_median_and_minimum_peer_count(
    run,
):
    amounts = [
        "1.04",
        "1.05",
        "10",
        "10",
        "11",
        "11",
        "105",
        "105.01",
        "0",
        "-3",
        "N/A",
    ]
    rates = [rate(amount, billing_class=None) for amount in amounts]
    rates += [rate(amount) for amount in ("1", "1", "1", "99")]
    actual = collect_sorted_rows(
        run(benchmarks.rate_outliers, raw_rates=rates),
        "negotiated_rate",
        "median_rate",
        "direction",
    )
    expected = {"-3.00": "low", "0.00": "low", "1.04": "low", "105.01": "high"}
    assert actual == sort_rows(
        (Decimal(amount), 10.5, direction) for amount, direction in expected.items()
    )


def test_providers_are_deduplicated_per_price_preferring_inline_source(run):
    inline_groups = [group("1", "1", None), group("2", tin=None)]
    provider_fields = {
        "provider_groups": inline_groups,
        "provider_references": ["7.10", "7.10", "bad"],
    }
    reference_json = json.dumps(
        {"provider_groups": [group(1, 2), group("2", tin=None)]}
    )
    references = [
        ("7.10", reference_json),
        ("7.10", reference_json),
        ("7.1", reference_json.replace("2", "3")),
        ("bad", "{"),
    ]
    result_df = run(
        table_builds.resolve_referenced_prices,
        staged_chunks=[
            chunk(negotiated_rates=[record(price(), price(), **provider_fields)])
        ],
        file_headers=[control_row(data_file_basename="a")],
        provider_refs=[
            control_row(segment_id=segment_id, provider_reference=text)
            for segment_id, text in references
        ],
    )
    expected = [
        ("1", "ein", "inline"),
        ("2", "ein", "reference"),
        ("2", None, "inline"),
    ]
    assert collect_sorted_rows(
        result_df, "npi", "tin_type", "provider_source"
    ) == sort_rows(expected * 2)
