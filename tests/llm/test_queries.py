"""Tests for the built-in corpus queries and the pipeline on realistic tables."""

import html
import re
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from ratebook.llm import queries
from ratebook.llm.corpus import read_table
from ratebook.llm.steps import checkpoint_to_parquet
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sql_rows,
    table_rows,
    with_clashing_columns,
)


@pytest.mark.parametrize(
    "name", ["benchmark_contamination", "shared_lines", "repeated_passages"]
)
def test_query_matches_reference_sql(spark, small_tables, name):
    query = getattr(queries, name)
    sql = getattr(queries, f"{name.upper()}_SQL")
    assert collect_sorted_rows(query(spark, small_tables)) == sql_rows(
        small_tables, sql
    )


def test_token_file_index_matches_reference_tokenizer(spark, small_tables):
    reference = Tokenizer.from_file(queries.tokenizer_file(queries.BYTE_TOKENIZER))
    offset = 0
    expected = []
    for doc_id, text in sorted(table_rows(small_tables, "documents", "doc_id", "text")):
        ids = np.array(
            [*reference.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert collect_sorted_rows(
        queries.token_file_index(spark, small_tables)
    ) == sort_rows(expected)


def test_nearest_neighbour_recall_is_at_least_90_percent(spark, medium_tables):
    expected = brute_force.find_nearest_neighbours(
        table_rows(medium_tables, "embeddings", "vec_id", "embedding"), every=50
    )
    actual = set(
        collect_sorted_rows(
            queries.nearest_embeddings(spark, medium_tables), "query_id", "vec_id"
        )
    )
    assert len(actual) == len(expected) and len(
        actual & {(row[0], row[2]) for row in expected}
    ) >= 0.9 * len(expected)


def test_toxicity_f1_exceeds_threshold_on_held_out_documents(spark, medium_tables):
    scored_df = queries.toxicity_scores(spark, medium_tables).join(
        read_table(spark, medium_tables, "labels"), "doc_id"
    )
    doc_ids, predicted, toxic = np.array(
        collect_sorted_rows(
            scored_df.filter("held_out"), "doc_id", "predicted", "toxic"
        )
    ).T
    assert {zlib.crc32(str(doc_id).encode()) % 4 for doc_id in doc_ids} == {2}
    assert 2 * (predicted & toxic).sum() / (predicted.sum() + toxic.sum()) > 0.75


def test_extracted_text_matches_article_words(spark, small_tables):
    text_by_page_id = dict(
        collect_sorted_rows(
            queries.page_main_texts(spark, small_tables), "page_id", "text"
        )
    )
    for page_id, page_html in table_rows(small_tables, "pages", "page_id", "html"):
        article_html = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        assert (
            text_by_page_id[page_id].split()
            == html.unescape(re.sub("<[^>]*>", " ", article_html)).split()
        )


def test_pipeline_matches_brute_force_stages(spark, small_tables):
    non_toxic_ids = {
        row.doc_id
        for row in queries.toxicity_scores(spark, small_tables)
        .filter("predicted = 0")
        .collect()
    }
    all_docs = table_rows(small_tables, "documents", "doc_id", "text")
    cleaned_docs = [
        (row[0], row[3])
        for row in brute_force.line_dedup(
            [doc for doc in all_docs if doc[0] in non_toxic_ids]
        )
    ]
    deduped_docs = [
        doc
        for doc, row in zip(
            cleaned_docs, brute_force.find_near_duplicates(cleaned_docs)
        )
        if row[3]
    ]
    hits = brute_force.find_contamination(
        deduped_docs, table_rows(small_tables, "benchmark", "item_id", "text")
    )
    reference = SentencePieceProcessor(
        model_file=queries.tokenizer_file(queries.PIECE_MODEL)
    )
    expected = [
        (doc_id, reference.encode(text), True)
        for (doc_id, text), row in zip(deduped_docs, hits)
        if not row[2]
    ]
    assert len(all_docs) > len(cleaned_docs) > len(deduped_docs) > len(expected)
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, small_tables), "doc_id", "ids", "round_trip"
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    "rows", [[], [*enumerate(EDGE_CASE_TEXTS, 9000), (None, "no id"), (9004, "one")]]
)
def test_stages_preserve_edge_case_rows_and_extra_columns(spark, small_tables, rows):
    input_df = docs_df = with_clashing_columns(documents(spark, rows))
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        docs_df = checkpoint_to_parquet(stage(spark, docs_df, small_tables))
        assert docs_df.dtypes == input_df.dtypes and collect_sorted_rows(
            docs_df
        ) == collect_sorted_rows(input_df)
    assert encode(spark, docs_df, small_tables).filter("round_trip").count() == len(
        rows
    )
