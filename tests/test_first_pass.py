"""Tests for documents read by a single task. All documents are synthetic, and some are intentionally malformed."""

import gzip
import json
import tracemalloc

import pytest
from pyarrow import fs

from ratebook.sources.document_tasks import DocumentSplitter
from ratebook.sources.documents import CHUNK_SIZE, PART_BYTES
from ratebook.sources.stage import get_modification_time


def make_document_bytes(num_segments: int) -> bytes:
    segment = {"name": "😀", "negotiated_rates": [{"note": "x" * 1000}]}
    return json.dumps(
        {"in_network": [segment] * num_segments}, ensure_ascii=False
    ).encode()


def run_first_pass(path):
    info = fs.LocalFileSystem().get_file_info(str(path))
    splitter = DocumentSplitter(CHUNK_SIZE, PART_BYTES, str(path.parent))
    return splitter.begin_file(
        path.name,
        path=str(path),
        size_bytes=info.size,
        modified_at=get_modification_time(info),
    )


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_first_pass_streams_chunks_with_bounded_memory(tmp_path, pack):
    (path := tmp_path / "a.json").write_bytes(pack(make_document_bytes(14_000)))
    tracemalloc.start()
    positions = [
        row["position"] for row in run_first_pass(path) if row["kind"] == "chunk"
    ]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert positions == list(range(14_000))
    assert peak_bytes < 3 * PART_BYTES


@pytest.mark.parametrize(
    "old, new",
    [
        (b"]}]}", b"]}]"),
        (b"]}]}", b"]}]}\xf0"),
        (b"in_network", b"provider_references"),
    ],
)
def test_error_detected_at_end_of_file_yields_only_error_summary(tmp_path, old, new):
    (path := tmp_path / "a.json").write_bytes(
        make_document_bytes(3_000).replace(old, new)
    )
    (summary,) = run_first_pass(path)
    assert summary["kind"] == "part" and summary["error"]
