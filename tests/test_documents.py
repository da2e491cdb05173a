"""Tests for reading rate documents. All documents are synthetic, and some are intentionally malformed."""

import gzip
import json
import tracemalloc
from itertools import repeat

import pytest
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id
from ratebook.queries import documents as document_queries
from ratebook.sources.byte_ranges import split_json_files, repartition_by_block
from ratebook.sources.documents import (
    list_documents,
    read_document_bodies,
    read_documents,
)
from ratebook.sources.stage import list_files, validate_task_uri
from tests.compare import assert_matches_sql, sort_rows, collect_sorted_rows
from tests.samples import document, make_input_df, segment, write_files

TRICKY_TEXT = 'é "in_network": [ },{ \\" \\\\'
LONG_DOCUMENT = json.dumps(
    {
        "first": TRICKY_TEXT,
        "provider_references": [
            {"provider_group_id": number, "location": TRICKY_TEXT}
            for number in range(30)
        ],
        "plan": {"a": {}, "b": [{}, {}]},
        "in_network": [
            segment(str(number), records=number % 4, name=TRICKY_TEXT * number)
            for number in range(25)
        ]
        + [None, dict(reversed(segment("scalars_come_last", records=60).items())), {}],
        "between": 1.5,
        "unknown": [{"negotiated_rates": [{}]}] * 30,
        "last": True,
    },
    ensure_ascii=False,
    indent=1,
)

json_values = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(max_size=8),
    lambda children: st.lists(children, max_size=4)
    | st.dictionaries(
        st.sampled_from(["a", '"', "negotiated_rates", "bundled_codes"]), children
    ),
    max_leaves=25,
)


def reassemble_documents(documents) -> dict[str, dict]:
    """Reassemble each readable document from its outline, provider references, segments and chunks."""
    reassembled = {
        row.data_file: json.loads(row.outline) for row in documents.readable.collect()
    }
    for row in documents.references.orderBy("seq_no").collect():
        assert row.seq_no == len(reassembled[row.data_file]["provider_references"])
        reassembled[row.data_file]["provider_references"].append(
            json.loads(row.provider_reference)
        )
    for row in documents.segments.orderBy("segment_idx").collect():
        assert row.segment_idx == len(reassembled[row.data_file]["in_network"])
        reassembled[row.data_file]["in_network"].append(json.loads(row.outline))
    for row in documents.chunks.orderBy("chunk_no").collect():
        parent_segment = reassembled[row.data_file]["in_network"][row.segment_idx]
        assert json.loads(row.scalars)["billing_code"] == parent_segment["billing_code"]
        assert (
            len(parent_segment[row.segment_type]) == row.chunk_no * documents.chunk_size
        )
        parent_segment[row.segment_type] += json.loads(row.elements)
    return reassembled


@pytest.mark.parametrize("part_bytes", [7, 300, 5000, 1_000_000])
def test_documents_round_trip_across_split_sizes_and_compression(
    spark, tmp_path, part_bytes
):
    files = {
        "plain.json": LONG_DOCUMENT,
        "in/zipped.json.gz": LONG_DOCUMENT,
        "misnamed.gz": LONG_DOCUMENT.encode(),
    }
    documents = read_documents(
        list_documents(spark, write_files(tmp_path, files)), 4, part_bytes
    )
    assert reassemble_documents(documents) == dict.fromkeys(
        files, json.loads(LONG_DOCUMENT) | {"unknown": []}
    )
    headers = [json.loads(row.header) for row in documents.files.collect()]
    assert headers == [{"first": TRICKY_TEXT, "between": 1.5, "last": True}] * 3


def test_large_document_body_is_split_across_tasks(spark):
    bodies = {"large.json": LONG_DOCUMENT, "small.json": document()}
    bodies_df = make_input_df(
        spark,
        "rate_files",
        [{"data_file": name, "body": body} for name, body in bodies.items()],
    )
    documents = read_document_bodies(bodies_df, chunk_size=4, part_bytes=2000)
    expected = {
        "large.json": json.loads(LONG_DOCUMENT) | {"unknown": []},
        "small.json": json.loads(document()),
    }
    assert reassemble_documents(documents) == expected
    assert documents.pieces.select("part").distinct().count() > 10


def test_byte_ranges_of_one_file_get_distinct_partitions(spark, tmp_path):
    files_df = list_documents(
        spark, write_files(tmp_path, {"a.json": document(*[segment()] * 100)})
    )
    block_bytes = files_df.first().size_bytes // 5 + 1
    ranges_df = repartition_by_block(
        split_json_files(files_df, block_bytes), "start", block_bytes
    )
    assert (
        len(set(ranges_df.select(spark_partition_id()).collect()))
        == ranges_df.count()
        == 5
    )


@pytest.mark.parametrize("part_bytes", [300, 1_000_000])
def test_malformed_files_report_errors_and_yield_no_data(spark, tmp_path, part_bytes):
    compressed = gzip.compress(LONG_DOCUMENT.encode())
    files = {
        "cut.json": LONG_DOCUMENT[:-3000],
        "lost_quote.json": LONG_DOCUMENT.replace('"12"', '"12', 1),
        "bad_number.json": LONG_DOCUMENT.replace("59.0", "NaN", 1),
        "two.json": LONG_DOCUMENT * 2,
        "no_segments.json": LONG_DOCUMENT.replace(
            '\n "in_network"', '\n "out_of_network"'
        ),
        "latin.json": LONG_DOCUMENT.encode("latin-1"),
        "cut.json.gz": compressed[:-30],
        "garbled.json.gz": compressed[:200] + bytes(50) + compressed[250:],
        "empty.json": "",
    }
    documents = read_documents(
        list_documents(spark, write_files(tmp_path, files)), part_bytes=part_bytes
    )
    assert {row.data_file for row in documents.files.collect() if row.error} == set(
        files
    )
    assert (
        documents.segments.isEmpty()
        and documents.references.isEmpty()
        and documents.chunks.isEmpty()
    )


def test_listing_includes_empty_and_nested_files_but_skips_hadoop_artifacts(
    spark, tmp_path
):
    included = {
        "a b+é%20.json": b"12",
        "v/w/x/y/z/empty.json": b"",
        "_draft.json": b"1",
        "_north/.in/a": b"1",
    }
    excluded = dict.fromkeys(
        [
            "_SUCCESS",
            "x/.a.json.crc",
            "_temporary/0/a.json",
            "v/w/x/y/_temporary/a.json",
        ],
        b"1",
    )
    files_df = list_files(
        spark, write_files(tmp_path / "st age[1]", included | excluded)
    )
    assert collect_sorted_rows(files_df, "relative_path", "size_bytes") == sort_rows(
        (name, len(data)) for name, data in included.items()
    )


def test_uri_validation_rejects_filesystem_unavailable_to_tasks():
    with pytest.raises(OSError, match="do not see the session's Hadoop settings"):
        validate_task_uri("unheardof://bucket/stage")


def test_planned_ranges_cover_segments_with_unique_task_names(spark, tables):
    ranges_df = document_queries.plan_segment_ranges(spark, tables)
    assert_matches_sql(
        ranges_df.drop("assigned_task_name"),
        tables,
        document_queries.UNNAMED_SEGMENT_RANGES_SQL,
    )
    task_names = collect_sorted_rows(ranges_df, "data_file", "assigned_task_name")
    assert (
        len(set(task_names)) == len(task_names)
        and len({len(name) for _, name in task_names}) <= 1
    )
