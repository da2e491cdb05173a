"""Tests for substring deduplication."""

import random

from pyspark.sql import functions as F

from ratebook.llm import recurrences
from ratebook.llm.substring_dedup import dedup_substrings, substring_report
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_clashing_columns,
    words,
)


def test_edge_cases_match_brute_force(spark):
    passage = words(1, 60)
    long_text = prose(2, 30_000)
    rows = [
        (5, " ".join(passage)),
        (-3, "\n".join(passage[10:45])),
        (6, f"{prose(6, 30)} {' '.join(passage[:19])}"),
        (7, " ".join(passage).upper()),
        (8, "again " * 3000),
        (9, f"{prose(9, 25)} " * 3),
        *((doc_id, f"{doc_id} {long_text}") for doc_id in (20, 21)),
        *(
            (doc_id, f"{prose(3, 19)} {'y' * 300_000}{doc_id // 32}")
            for doc_id in (30, 31, 32)
        ),
        (None, " ".join(passage)),
        *[(40, f"{prose(40, 30)} {' '.join(passage)}")] * 2,
        *enumerate(EDGE_CASE_TEXTS, 100),
    ]
    assert collect_sorted_rows(substring_report(documents(spark, rows))) == sort_rows(
        brute_force.substring_dedup(rows)
    )


def test_overlapping_duplicates_match_brute_force_across_slices_buckets_and_shards(
    spark, monkeypatch
):
    for name, value in {
        "SLICE_BYTES": 300,
        "BUCKET_BYTES": 500,
        "PAGE_WINDOWS": 7,
        "FAN_OUT": 2,
    }.items():
        monkeypatch.setattr(recurrences, name, value)
    rows = [
        (doc_id, prose(doc_id, 50, vocabulary=4))
        for doc_id in random.Random(0).sample(range(1000), 80)
    ]
    report_df = substring_report(documents(spark, rows), width=5, shard_words=20)
    assert collect_sorted_rows(report_df) == sort_rows(
        brute_force.substring_dedup(rows, width=5)
    )


def test_limits_fan_out_per_source_for_high_frequency_passage(spark, monkeypatch):
    monkeypatch.setattr(recurrences, "SLICE_BYTES", 1000)
    monkeypatch.setattr(recurrences, "FAN_OUT", 8)
    recurrences_df = recurrences.find_recurrences(
        documents(spark, [(doc_id, prose(0, 30)) for doc_id in range(600)]), 20
    )
    source_counts_df = recurrences_df.groupBy("source_id").count()
    assert (
        recurrences_df.count() == 599
        and source_counts_df.agg(F.max("count")).first()[0] < 16
    )


def test_preserves_columns_and_whitespace(spark):
    rows = [(1, "a b c d\n"), (2, "x\n\ny a b\tc d\u00a0e  z\n"), (3, None)]
    deduped_df = dedup_substrings(
        with_clashing_columns(documents(spark, rows)), width=3
    )
    assert collect_sorted_rows(deduped_df) == [
        (*row, *CLASHING_NAMES)
        for row in (rows[0], (2, "x\n\ny d\u00a0e  z\n"), rows[2])
    ]


def test_handles_empty_input(spark):
    assert substring_report(documents(spark, [])).isEmpty()
