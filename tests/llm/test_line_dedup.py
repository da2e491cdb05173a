"""Tests for line-level deduplication across documents."""

import re

from ratebook.llm.line_dedup import dedup_lines, line_report
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_clashing_columns,
)

FOOTER = "All rights are reserved here"


def test_keeps_duplicate_line_only_in_last_document(spark):
    rows = [
        (1, f"first\n{FOOTER}\n{FOOTER}"),
        (2, f" \t{FOOTER.upper()}\r"),
        (3, f"{FOOTER}\nlast\n{FOOTER}"),
        (4, "nineteen characters\nÉtwenty characters!!"),
        (5, "nineteen characters\nÉtwenty characters!!"),
        (6, "nineteen characters\nétwenty characters!!"),
    ]
    assert collect_sorted_rows(line_report(documents(spark, rows))) == [
        (1, 3, 2, "first"),
        (2, 1, 1, ""),
        *((doc_id, text.count("\n") + 1, 0, text) for doc_id, text in rows[2:]),
    ]


def test_edge_cases_and_high_frequency_line_match_brute_force(spark):
    long_text = "\n".join(prose(line_index % 7000, 5) for line_index in range(20_000))
    rows = [(doc_id, f"{prose(doc_id % 90, 6)}\n{FOOTER}\n") for doc_id in range(200)]
    rows += [
        *enumerate(EDGE_CASE_TEXTS * 3, 300),
        *((doc_id, long_text) for doc_id in (-1, -2, -3)),
    ]
    rows += [
        (None, FOOTER),
        (None, None),
        *[(900, prose(900, 9))] * 3,
        rows[0],
        (1, f"another text\n{FOOTER}"),
    ]
    assert collect_sorted_rows(line_report(documents(spark, rows))) == sort_rows(
        brute_force.line_dedup(rows)
    )


def test_preserves_columns_and_updates_char_count(spark):
    rows = [(doc_id, f"é{doc_id}\n{FOOTER}", 31) for doc_id in range(3)] + [
        (9, None, None)
    ]
    docs_df = with_clashing_columns(
        spark.createDataFrame(rows, "doc_id int, text string, n_chars long")
    )
    deduped_df = dedup_lines(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduped_df) == [
        (*row, *CLASHING_NAMES) for row in [(0, "é0", 2), (1, "é1", 2), *rows[2:]]
    ]


def test_handles_empty_input_without_python_udfs(spark, capsys):
    report_df = line_report(documents(spark, []))
    report_df.explain()
    assert report_df.isEmpty() and not re.search(
        "Python|Arrow", capsys.readouterr().out
    )
