"""Tests for the block summaries used to split large files into byte ranges. All data is synthetic."""

import random
import tracemalloc

import pytest

from ratebook.sources import byte_ranges
from ratebook.sources.documents import PART_BYTES


def test_block_summary_peak_memory_is_below_input_size(tmp_path):
    (path := tmp_path / "a.json").write_bytes(
        b'{"in_network":[' + b'{"a":[1,"2"]},' * 1_000_000 + b"{}]}"
    )
    tracemalloc.start()
    (summary,) = byte_ranges._summarise_block(PART_BYTES, str(path), 0)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (summary["quotes"], summary["cases"][0]) == (
        4_000_002,
        {"depth_change": 0, "first_cuts": {2: 28}},
    )
    assert peak_bytes < path.stat().st_size


@pytest.mark.parametrize("slice_bytes", [1, 2, 3, 7, 50])
def test_block_summaries_are_independent_of_slice_size(
    tmp_path, monkeypatch, slice_bytes
):
    text = "".join(
        random.Random(slice_bytes).choices([*'\\\\"{}[], x', "},{", "} , {"], k=2000)
    )
    (path := tmp_path / "a.json").write_text(text)

    def summarise_blocks():
        return [
            next(byte_ranges._summarise_block(97, str(path), offset))
            for offset in range(0, len(text), 97)
        ]

    expected = summarise_blocks()
    monkeypatch.setattr(byte_ranges, "_SLICE_BYTES", slice_bytes)
    assert summarise_blocks() == expected
