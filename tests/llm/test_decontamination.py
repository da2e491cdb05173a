"""Tests for detecting and removing benchmark contamination. The benchmark items are synthetic."""

import numpy as np
import pytest

from ratebook.llm import decontamination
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

QUESTION = words(1, 14)
ITEMS = [
    (10, " ".join(QUESTION)),
    (9, " ".join(QUESTION[2:12])),
    (2, "Short, école item"),
    (2, "Short, école item"),
    (None, "nameless item"),
    (4, None),
    (5, "?!"),
]
ROWS = [
    (1, f"before {' '.join(QUESTION).upper()} after"),
    (2, ",\n".join(QUESTION[:10])),
    (3, " ".join(QUESTION[:9])),
    (4, "é SHORT-école_item! kept short école item short école item"),
    (5, "short École item"),
    (6, "a nameless item"),
    (7, f"{prose(7, 200_000)} {' '.join(QUESTION[4:])}"),
    (None, "short école item"),
    (2, ",\n".join(QUESTION[:10])),
    (2, "a clean text under a used id"),
    *enumerate(EDGE_CASE_TEXTS, 100),
]


def benchmark(spark, items=ITEMS):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def collect_contamination_rows(contamination_df):
    return collect_sorted_rows(
        contamination_df, "doc_id", "n_words", "n_hit", "item_ids"
    )


@pytest.mark.parametrize("windows_per_broadcast", [1000, 3])
def test_hits_match_brute_force_regardless_of_broadcast_size(
    spark, windows_per_broadcast
):
    docs_df = with_clashing_columns(documents(spark, ROWS))
    contamination_df = decontamination.find_contamination(
        docs_df, benchmark(spark), windows_per_broadcast=windows_per_broadcast
    )
    assert collect_contamination_rows(contamination_df) == sort_rows(
        brute_force.find_contamination(ROWS, ITEMS)
    )
    assert (1, 16, 14, ["10", "9"]) in collect_contamination_rows(contamination_df)


def test_hash_collisions_are_not_counted_as_hits(spark, monkeypatch):
    class AlwaysMatchingHashSet:
        widths = (2, 3, 10)

        def find(self, fingerprints):
            return np.arange(len(fingerprints))

    monkeypatch.setattr(
        decontamination, "_hash_sets", lambda *_: [AlwaysMatchingHashSet()]
    )
    contamination_df = decontamination.find_contamination(
        documents(spark, ROWS[:6]), benchmark(spark)
    )
    assert collect_contamination_rows(contamination_df) == sort_rows(
        brute_force.find_contamination(ROWS[:6], ITEMS)
    )


def test_removes_contaminated_spans_or_documents(spark):
    rows = [*ROWS[:5], (2, "clean"), (8, None)]
    docs_df = with_clashing_columns(documents(spark, rows))
    rows_without_spans = [
        (1, "before  after"),
        (2, ""),
        rows[2],
        (4, "é ! kept  "),
        *rows[4:],
    ]
    for operator, expected in [
        (decontamination.cut_contaminated_spans, rows_without_spans),
        (decontamination.drop_contaminated, [rows[2], *rows[4:]]),
    ]:
        assert collect_sorted_rows(operator(docs_df, benchmark(spark))) == sort_rows(
            (*row, *CLASHING_NAMES) for row in expected
        )


def test_handles_empty_corpus_or_benchmark(spark):
    assert decontamination.find_contamination(
        documents(spark, []), benchmark(spark)
    ).isEmpty()
    contamination_df = decontamination.find_contamination(
        documents(spark, ROWS[:1]), benchmark(spark, [])
    )
    assert collect_contamination_rows(contamination_df) == [(1, 16, 0, [])]
