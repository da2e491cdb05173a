"""Tests for reading and loading CSV feeds. All records are synthetic, and some are intentionally malformed."""

import csv
import io
import os
import random
from datetime import datetime
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_distinct, spark_partition_id

from ratebook.operators.averages import group_prices
from ratebook.operators.labels import fill_blank_labels
from ratebook.plans import feed_load
from ratebook.schemas import INPUT_TABLES
from ratebook.sources import csv_records, feeds
from ratebook.sources.csv_records import CRLF, LF, PART_BYTES, read_records
from tests.compare import sort_rows, collect_sorted_rows
from tests.faults import check_after_every_crash
from tests.samples import (
    EDGE_CASE_FEED_FILES,
    EDGE_CASE_TABLES,
    feed_records,
    make_input_df,
    rate,
    rate_line,
    write_files,
)


def write_stage(folder, files: dict[str, list[str]], line_end: str = LF) -> str:
    return write_files(
        folder,
        {
            name: "".join(line + line_end for line in lines)
            for name, lines in files.items()
        },
    )


def read_stage(
    spark,
    stage: str,
    feed: feeds.Feed,
    part_bytes: int = PART_BYTES,
    line_end: str = LF,
):
    return feeds.read_feed_files(
        feed.own(feeds.list_feed_files(spark, stage)), feed, line_end, part_bytes
    )


@pytest.mark.parametrize(
    ("part_bytes", "line_end"), [(PART_BYTES, LF), (400, LF), (400, CRLF)]
)
def test_random_fields_round_trip_through_csv(spark, tmp_path, part_bytes, line_end):
    rng = random.Random(7)

    def generate_field() -> str | None:
        return (
            None
            if rng.random() < 0.1
            else "".join(rng.choices('ab ,"\n\r\t\\#é\0', k=rng.randrange(6)))
        )

    def serialize_field(value: str | None) -> str:
        if value is None or (
            value and not set(value) & set(',"\n') and rng.random() < 0.7
        ):
            return value or ""
        return '"' + value.replace('"', '""') + '"'

    rows = [
        (generate_field(), generate_field(), None, generate_field())
        for _ in range(1500)
    ]
    files = {"p/providers/a.csv": [",".join(map(serialize_field, row)) for row in rows]}
    from_file_df = read_stage(
        spark,
        write_stage(tmp_path / "sent", files, line_end),
        feeds.PROVIDERS,
        part_bytes,
        line_end,
    )
    from_table_df = feeds.parse_records(
        make_input_df(spark, "feed_records", feed_records(files)), feeds.PROVIDERS
    )
    feeds.write_feed_files(from_table_df, feeds.PROVIDERS, f"{tmp_path}/written/p")
    for parsed_df in (
        from_file_df,
        from_table_df,
        read_stage(spark, f"{tmp_path}/written", feeds.PROVIDERS),
    ):
        assert collect_sorted_rows(
            feeds.filter_valid_records(parsed_df), *feeds.PROVIDERS.schema.names
        ) == sort_rows(rows)
    max_partition_rows = (
        from_file_df.groupBy(spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert part_bytes == PART_BYTES or max_partition_rows < len(rows) / 6


@pytest.mark.parametrize("part_bytes", [PART_BYTES, 150])
def test_file_and_table_inputs_give_same_validation_results(
    spark, tmp_path, part_bytes
):
    files = EDGE_CASE_FEED_FILES | {
        "north/rates/_looks_hidden.csv": [rate_line()],
        "north/rates/12:30.csv": [rate_line()],
    }
    columns = ("feed_file", *feeds.RATES.schema.names, "reason", "field_count")
    from_files_df = read_stage(
        spark, write_stage(tmp_path / "a {b}", files), feeds.RATES, part_bytes
    )
    from_table_df = feeds.parse_records(
        feeds.RATES.own(make_input_df(spark, "feed_records", feed_records(files))),
        feeds.RATES,
    )
    assert collect_sorted_rows(from_files_df, *columns) == collect_sorted_rows(
        from_table_df, *columns
    )


@pytest.mark.parametrize("part_bytes", [PART_BYTES, 300, 17])
def test_unescaped_quotes_do_not_drop_records_at_any_split_size(
    spark, tmp_path, part_bytes
):
    def make_lines(unescaped_indices: set[int]) -> list[str]:
        descriptions = (
            f'{number}" tube' if number in unescaped_indices else f'"{number}\n""x"","'
            for number in range(50)
        )
        return [*(rate_line(description=text) for text in descriptions), 'a 5" reject']

    cases = {"none": set(), "one": {0}, "two": {0, 40}, "many": set(range(0, 50, 3))}
    files = {
        f"p/rates/{name}{suffix}": make_lines(indices)
        for name, indices in cases.items()
        for suffix in (".csv", ".gz")
    }
    parsed_df = read_stage(spark, write_stage(tmp_path, files), feeds.RATES, part_bytes)
    counts_df = parsed_df.groupBy("feed_file", "reason").agg(
        count_distinct(coalesce("description", "record_text"))
    )
    expected_per_file = [(None, 50), ("too_few_fields", 1)]
    assert collect_sorted_rows(counts_df) == sort_rows(
        (name, *reason_count) for name in files for reason_count in expected_per_file
    )


@pytest.mark.parametrize("part_bytes", [PART_BYTES, 50, 7])
def test_record_splitting_matches_csv_module_on_random_input(
    spark, tmp_path, monkeypatch, part_bytes
):
    monkeypatch.setattr(csv_records, "_READ_BYTES", 13)
    rng = random.Random(3)
    files = {
        f"{number}.csv": "".join(rng.choices('aa,,"\n', k=20 * number))
        for number in range(25)
    }
    records = read_records(
        feeds.list_feed_files(spark, write_files(tmp_path, files)), LF, part_bytes
    ).collect()
    actual = [
        (row.feed_file, fields)
        for row in records
        for fields in csv.reader([row.record_text])
    ]
    expected = [
        (name, fields)
        for name, text in files.items()
        for fields in csv.reader(io.StringIO(text))
        if fields
    ]
    assert sorted(actual) == sorted(expected)


def test_load_reconciles_record_counts_per_payer(spark, warehouse, tmp_path):
    warehouse.replace(
        "raw_rates",
        make_input_df(spark, "raw_rates", [rate(), rate(reporting_entity_type="")]),
    )
    files = {
        "north/rates/2025-01/a.csv": [rate_line()] * 3,
        "north/rates/new.csv": [rate_line(), rate_line(groups=""), "too,short"],
        "_unknown/rates/new.csv": [rate_line()],
    }
    payers_df = spark.createDataFrame(
        [("north", "NORTH"), ("idle", "IDLE")], INPUT_TABLES["payers"]
    )
    assert collect_sorted_rows(
        feed_load.load_and_reconcile(
            warehouse, write_stage(tmp_path, files, CRLF), payers_df, CRLF
        )
    ) == [
        ("_unknown", None, 1, 0, 0, 1, 0, 0, 0),
        ("idle", "IDLE", 0, 0, 0, 0, 0, 0, 0),
        ("north", "NORTH", 6, 3, 1, 2, 2, 4, 1),
    ]
    assert feed_load.count_payer_rows(warehouse, "NORTH") == 4


def test_load_is_idempotent_and_quarantines_invalid_records(spark, warehouse, tmp_path):
    warehouse.replace(
        "raw_rates",
        make_input_df(spark, "raw_rates", [rate(), rate(feed_file="old/rates/a.csv")]),
    )
    files = {
        "north/rates/2025-01/a.csv": [rate_line()] * 3,
        "north/rates/new.csv.gz": [rate_line("1"), rate_line("1"), "too,short"],
        "inbox/rates/new.csv": [rate_line("2"), rate_line(groups="oops")],
    }
    stage = write_stage(tmp_path, files)
    os.utime(tmp_path / "inbox/rates/new.csv", (86_400, 86_400))
    fill_labels = partial(
        fill_blank_labels,
        payers=make_input_df(spark, "payers", EDGE_CASE_TABLES["payers"]),
    )

    actions_df = feed_load.load_feeds(
        warehouse, stage, label_rates=fill_labels, files_per_load=1
    )
    assert collect_sorted_rows(
        feed_load.summarize_load(warehouse, actions_df).drop("target_table")
    ) == [
        ("inbox/rates/new.csv", "loaded", 1, 1),
        ("north/rates/2025-01/a.csv", "skipped", 1, 0),
        ("north/rates/new.csv.gz", "loaded", 2, 1),
        ("old/rates/a.csv", "kept", 1, 0),
    ]
    assert (
        collect_sorted_rows(feed_load.load_feeds(warehouse, stage), "action")
        == [("skipped",)] * 3
    )
    loaded_df = warehouse.read("raw_rates").filter("negotiated_rate <> '100'")
    assert collect_sorted_rows(
        loaded_df, "negotiated_rate", "reporting_entity_name"
    ) == [("1", "NORTH"), ("1", "NORTH"), ("2", "")]
    assert collect_sorted_rows(
        loaded_df.filter("negotiated_rate = '2'"), "delivered_at"
    ) == [(datetime(1970, 1, 2),)]
    assert collect_sorted_rows(
        warehouse.read("raw_rates_rejects"), "feed_file", "reason", "record_text"
    ) == [
        ("inbox/rates/new.csv", "bad_list", rate_line(groups="oops")),
        ("north/rates/new.csv.gz", "too_few_fields", "too,short"),
    ]


def test_retried_load_adds_no_duplicates_when_new_files_arrive(spark, tmp_path):
    initial_files = {"p/rates/b.csv": [rate_line("1"), "bad"]}
    stages = write_stage(tmp_path / "then", initial_files), write_stage(
        tmp_path / "now", initial_files | {"p/rates/a.csv": [rate_line("2")]}
    )
    load = partial(feed_load.load_feeds, kinds=[feeds.RATES])

    def retry_and_verify(warehouse) -> None:
        load(warehouse, stages[1])
        assert collect_sorted_rows(warehouse.read("raw_rates"), "negotiated_rate") == [
            ("1",),
            ("2",),
        ]
        assert warehouse.read("raw_rates_rejects").count() == 1

    check_after_every_crash(spark, partial(load, stage=stages[0]), retry_and_verify)


def test_feed_pipeline_end_to_end(spark, warehouse, tmp_path):
    payers_df = make_input_df(spark, "payers", EDGE_CASE_TABLES["payers"])
    rates_df, providers_df = feed_load.run_feed_pipeline(
        warehouse, write_stage(tmp_path, EDGE_CASE_FEED_FILES), payers_df
    )
    assert collect_sorted_rows(
        spark.table(warehouse.sql_name("rates"))
        .select("reporting_entity_type")
        .distinct()
    ) == [("HEALTH_INSURANCE_PAYER",)]
    assert collect_sorted_rows(group_prices(rates_df, providers_df, "35606")) == [
        ("NORTH", "1.1", 3, 10.0, 0),
        ("NORTH", "305.77", 1, 1.01, 0),
        ("NORTH", "305.770", 2, 1.01, 2),
        ("NORTH", None, 1, 1.01, 0),
        (None, "1.10", 1, 20.0, 1),
    ]


def test_labelling_fills_only_blanks_and_rewrites_only_affected_loads(spark, warehouse):
    payers_df = make_input_df(spark, "payers", EDGE_CASE_TABLES["payers"])
    warehouse.append(
        "raw_rates",
        make_input_df(spark, "raw_rates", [rate(), rate(reporting_entity_name=None)]),
        "labelled",
    )
    warehouse.append(
        "raw_rates",
        make_input_df(spark, "raw_rates", [rate("5", reporting_entity_name="")]),
        "blank",
    )
    unaffected_load = warehouse.loads("raw_rates")["labelled"]
    expected = collect_sorted_rows(
        make_input_df(
            spark, "raw_rates", [rate(), rate(reporting_entity_name=None), rate("5")]
        )
    )
    for expected_filled in (1, 0):
        report_df = feed_load.label_blank_payers(warehouse, payers_df)
        assert sum(row.names_filled for row in report_df.collect()) == expected_filled
        assert collect_sorted_rows(warehouse.read("raw_rates")) == expected
    assert warehouse.loads("raw_rates")["labelled"] == unaffected_load
