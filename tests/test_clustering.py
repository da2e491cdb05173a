"""Tests for output file sizing in clustered tables."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from ratebook.plans import table_changes


def test_file_count_scales_with_row_count_for_compressible_data(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(table_changes, "CLUSTERED_FILE_ROWS", 2_000)
    warehouse.replace(
        "t",
        spark.range(60_000).select(
            (col("id") % 3).alias("key"), lit("wide" * 50).alias("text")
        ),
    )
    files = table_changes.cluster_table(warehouse, "t", "key").inputFiles()
    row_counts = [
        pq.read_metadata(path.removeprefix("file://")).num_rows for path in files
    ]
    assert sum(row_counts) == 60_000 and max(row_counts) < 4_000


@pytest.mark.parametrize(
    "wide", ["text", "array(null, text)", "named_struct('entries', map(1, text))"]
)
def test_wide_rows_use_more_sort_partitions_than_narrow_rows(
    spark, warehouse, monkeypatch, wide
):
    monkeypatch.setattr(
        table_changes, "CLUSTERED_FILE_DECODED_BYTES", 1 << 20, raising=False
    )
    df = spark.range(30_000).selectExpr("id % 3 AS key", "repeat('wide', 250) AS text")
    row_counts = {}
    for table, value_expr in {"narrow": "1", "wide": wide}.items():
        warehouse.replace(table, df.selectExpr("key", f"{value_expr} AS value"))
        files = table_changes.cluster_table(warehouse, table, "key").inputFiles()
        row_counts[table] = [
            pq.read_metadata(path.removeprefix("file://")).num_rows for path in files
        ]
    assert len(row_counts["narrow"]) == table_changes.FEWEST_CLUSTERED_FILES
    assert (
        sum(row_counts["wide"]) == 30_000 and max(row_counts["wide"]) * 1000 < 2 << 20
    )
