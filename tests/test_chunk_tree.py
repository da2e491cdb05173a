"""Tests for partitioned directory trees of Parquet chunks."""

import pyarrow.parquet as pq
from ratebook.schemas import CHUNK_KEYS
from ratebook.sources import chunk_tree
from tests.compare import sort_rows, collect_sorted_rows
from tests.samples import chunk, make_input_df, record

CHUNKS = [
    chunk("0450", "007", negotiated_rates=[record()]),
    chunk("é +%41(2)", "A B", "bundled_codes"),
]


def make_keyed_chunks(spark, chunks):
    return chunk_tree.with_path_keys(make_input_df(spark, "staged_chunks", chunks))


def test_partition_filter_prunes_other_files(spark, tmp_path):
    chunk_tree.append_to_tree(make_keyed_chunks(spark, CHUNKS), str(tmp_path))
    (pruned_file,) = (
        path for path in tmp_path.rglob("part-*") if "bundled_codes" in str(path)
    )
    pruned_file.write_bytes(b"spoilt on purpose, so that opening it fails")
    for condition in ("p_data_fl = '0450'", "p_segment_type = 'negotiated_rates'"):
        df = chunk_tree.read_tree(spark, str(tmp_path)).filter(condition)
        assert collect_sorted_rows(df, *CHUNK_KEYS.names) == [
            ("0450", "007", "CPT_2025", "ffs", "negotiated_rates")
        ]


def test_catalog_table_shows_new_partitions_only_after_refresh(
    spark, warehouse, tmp_path
):
    chunk_tree.append_to_tree(make_keyed_chunks(spark, CHUNKS[:1]), str(tmp_path))
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("part-*")
    }
    table = chunk_tree.TreeTable(spark, warehouse.sql_name("chunks"), str(tmp_path))
    chunk_tree.append_to_tree(make_keyed_chunks(spark, CHUNKS[1:]), str(tmp_path))
    assert collect_sorted_rows(table.read(), "p_data_fl") == [("0450",)]
    for _ in range(2):
        table.refresh()
        assert collect_sorted_rows(table.read(), "p_data_fl") == [
            ("0450",),
            ("é +%41(2)",),
        ]
    assert {
        path: path.stat().st_mtime_ns for path in original_mtimes
    } == original_mtimes


def test_file_count_is_bounded_and_document_lookups_prune_partitions(spark, tmp_path):
    names = [f"document_{i}" for i in range(200)]
    chunk_tree.append_to_tree(
        make_keyed_chunks(spark, [chunk(name) for name in ["", *names]]), str(tmp_path)
    )
    files = list(tmp_path.rglob("part-*"))
    assert len(files) <= 64
    assert collect_sorted_rows(
        chunk_tree.read_tree(spark, str(tmp_path)), "p_data_fl"
    ) == sort_rows(zip(["", *names]))

    for path in files:
        if not set(pq.ParquetFile(path).read()["p_data_fl"].to_pylist()) & set(
            names[:2]
        ):
            path.write_bytes(b"spoilt on purpose, so that opening it fails")
    assert collect_sorted_rows(
        chunk_tree.read_tree(spark, str(tmp_path), names[:2]), "p_data_fl"
    ) == [*zip(names[:2])]
    filtered_df = chunk_tree.read_tree(spark, str(tmp_path)).filter(
        "p_data_fl = 'document_1'"
    )
    assert collect_sorted_rows(filtered_df, "p_data_fl") == [("document_1",)]
