"""Split large files into byte ranges that tasks can read independently.

Parsing JSON from an arbitrary offset requires the quote state and nesting depth at that offset.
Each block is therefore summarised independently for both possible start states: outside and
inside quotes. Cumulative sums over a file's blocks then resolve the actual state.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    lead,
    lit,
    sequence,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, MapType

from ratebook.concurrency import repartition_round_robin
from ratebook.schemas import LONG, STRING, struct
from ratebook.sources.stage import flat_map_in_arrow, resolve_filesystem

_QUOTE = ord('"')
_IS_SIGN = bytes(code in b'"{}[],' for code in range(256))
_DEPTH_STEPS = np.array(
    [(code in b"{[") - (code in b"}]") for code in range(256)], np.int8
)
# Summarising uses many times the input size in memory, so each block is read in slices.
_SLICE_BYTES = 256 << 10
# Nesting depth of the elements in a document's top-level arrays.
_ELEMENT_DEPTH = 2
_BLOCK_SUMMARY = struct(
    path=STRING,
    offset=LONG,
    quotes=LONG,
    cases=ArrayType(struct(depth_change=LONG, first_cuts=MapType(LONG, LONG))),
)


def list_file_blocks(files: DataFrame, block_bytes: int) -> DataFrame:
    """Return the path and offset of every block in `files` (path, size_bytes), distributed across partitions."""
    offsets = sequence(
        lit(0), greatest(col("size_bytes") - 1, lit(0)), lit(block_bytes)
    )
    return repartition_by_block(
        files.select("path", explode(offsets).alias("offset")), "offset", block_bytes
    )


def repartition_by_block(df: DataFrame, offset: str, block_bytes: int) -> DataFrame:
    """Repartition rows by path and offset so that adjacent blocks go to different partitions."""
    return repartition_round_robin(
        df, F.hash("path") + floor(col(offset) / block_bytes)
    )


def build_byte_ranges(files: DataFrame, split_points: DataFrame) -> DataFrame:
    """Return one row per byte range of each file, adding `start` and `stop` (exclusive).

    `split_points` has a path and `cut`, the byte offset of a separator that is excluded from both ranges.
    """
    split_points = files.select("path", lit(-1).alias("cut")).union(split_points)
    next_split = lead("cut").over(Window.partitionBy("path").orderBy("cut"))
    ranges = split_points.select(
        "path", (col("cut") + 1).alias("start"), next_split.alias("stop")
    )
    return files.join(ranges, "path").withColumn("stop", coalesce("stop", "size_bytes"))


def split_json_files(files: DataFrame, block_bytes: int) -> DataFrame:
    """Split JSON files into byte ranges between objects of a top-level array, at most once per block."""
    summaries = flat_map_in_arrow(
        list_file_blocks(files, block_bytes),
        partial(_summarise_block, block_bytes),
        _BLOCK_SUMMARY,
    )
    preceding_blocks = (
        Window.partitionBy("path")
        .orderBy("offset")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    inside_quotes = coalesce(F.sum("quotes").over(preceding_blocks), lit(0)) % 2
    depth = coalesce(F.sum("actual.depth_change").over(preceding_blocks), lit(0))
    split_point = when(
        col("offset") > 0, try_element_at("actual.first_cuts", _ELEMENT_DEPTH - depth)
    )
    resolved = summaries.withColumn("actual", get("cases", inside_quotes.cast("int")))
    return build_byte_ranges(
        files, resolved.select("path", split_point.alias("cut")).dropna()
    )


def _summarise_block(block_bytes: int, path: str, offset: int) -> Iterator[dict]:
    quote_count = 0
    states = (_BlockScanState(), _BlockScanState())
    for chars, positions in _scan_structural_chars(path, offset, offset + block_bytes):
        quote_parity = np.bitwise_xor.accumulate(chars == _QUOTE) ^ bool(
            quote_count % 2
        )
        for state, outside_quotes in zip(states, (~quote_parity, quote_parity)):
            state.add(chars[outside_quotes], positions[outside_quotes])
        quote_count += int((chars == _QUOTE).sum())
    summaries = [
        {"depth_change": state.depth_change, "first_cuts": state.first_cuts}
        for state in states
    ]
    yield {"path": path, "offset": offset, "quotes": quote_count, "cases": summaries}


def _scan_structural_chars(
    path: str, start: int, stop: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a block's brackets, commas and unescaped quotes with their file offsets, one slice at a time."""
    filesystem, local_path = resolve_filesystem(path)
    with filesystem.open_input_file(local_path) as source:
        # Backslashes immediately before the block determine whether its first byte is escaped.
        while start > 0 and source.read_at(1, start - 1) == b"\\":
            start -= 1
        pending_escape = b""
        for offset in range(start, min(stop, source.size()), _SLICE_BYTES):
            data = pending_escape + source.read_at(
                min(_SLICE_BYTES, stop - offset), offset
            )
            data = data.replace(b"\\\\", b"__").replace(b'\\"', b"__")
            positions = np.flatnonzero(
                np.frombuffer(data.translate(_IS_SIGN), np.bool_)
            )
            yield np.frombuffer(data, np.uint8)[positions], offset - len(
                pending_escape
            ) + positions
            pending_escape = b"\\" if data.endswith(b"\\") else b""


class _BlockScanState:
    """Tracks a block's net depth change and its first candidate split point at each depth relative to its start."""

    def __init__(self) -> None:
        self.depth_change, self.first_cuts = 0, {}
        self._last_signs = np.empty(0, np.uint8)
        self._last_places = np.empty(0, np.int64)

    def add(self, chars: np.ndarray, places: np.ndarray) -> None:
        """Process the next unquoted structural characters, whose file offsets are in `places`.

        A split point matches three characters (`},{`), so the last two from the previous call are rescanned.
        """
        start_depth = self.depth_change - int(_DEPTH_STEPS[self._last_signs].sum())
        self.depth_change += int(_DEPTH_STEPS[chars].sum())
        chars = np.concatenate([self._last_signs, chars])
        places = np.concatenate([self._last_places, places])
        depths = start_depth + np.cumsum(_DEPTH_STEPS[chars], dtype=np.int32)
        comma_indices = 1 + np.flatnonzero(
            (chars[:-2] == ord("}"))
            & (chars[1:-1] == ord(","))
            & (chars[2:] == ord("{"))
        )
        unique_depths, first_indices = np.unique(
            depths[comma_indices], return_index=True
        )
        self.first_cuts = (
            dict(
                zip(
                    unique_depths.tolist(),
                    places[comma_indices[first_indices]].tolist(),
                )
            )
            | self.first_cuts
        )
        self._last_signs, self._last_places = chars[-2:], places[-2:]
