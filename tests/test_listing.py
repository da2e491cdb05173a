"""Tests for directory listing within a task, using empty synthetic files."""

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from ratebook.sources import stage


def list_folder_entries(folder, recursive):
    root_batch = pa.RecordBatch.from_pylist(
        [{"relative_path": ""}], to_arrow_schema(stage._ENTRY)
    )
    return stage._expand_folders(str(folder), recursive, iter([root_batch]))


@pytest.mark.parametrize("recursive", [False, True])
def test_peak_memory_does_not_grow_with_file_count(tmp_path, monkeypatch, recursive):
    monkeypatch.setattr(stage, "_BATCH_ROWS", 200)
    peak_bytes = []
    for num_files in (1_000, 10_000):
        for number in range(num_files):
            (tmp_path / f"{number}.json").touch()
        batches = list_folder_entries(tmp_path, recursive)
        tracemalloc.start()
        num_listed = sum(batch.num_rows for batch in batches)
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert num_listed == num_files
    assert peak_bytes[1] < 1.5 * peak_bytes[0]


@pytest.mark.parametrize(
    "recursive, expected",
    [(False, ["a", "link"]), (True, ["a/b/c.json", "link/c.json"])],
)
def test_listing_follows_symlinks_and_skips_broken_links(tmp_path, recursive, expected):
    (tmp_path / "a/b").mkdir(parents=True)
    (tmp_path / "a/b/c.json").touch()
    (tmp_path / "link").symlink_to(tmp_path / "a/b")
    (tmp_path / "broken").symlink_to(tmp_path / "nowhere")
    assert (
        sorted(
            pa.Table.from_batches(list_folder_entries(tmp_path, recursive))[
                "relative_path"
            ].to_pylist()
        )
        == expected
    )
