"""Split CSV files into records, using the same rule regardless of file size.

A line feed ends a record unless it is inside a quoted field. A quote opens a quoted field only at the start
of the field; elsewhere it is a literal character. Spark's CSV reader cannot split files with multiline
fields, so this module finds the record boundaries and leaves field parsing to Spark.

After a line feed, the parser is either between records or inside quotes. Each block of a large file is
summarised independently for both start states, and a prefix scan over the blocks resolves the actual state.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_if, lag, when
from pyspark.sql.types import BinaryType, BooleanType, StructType

from ratebook.schemas import LONG, STRING, struct
from ratebook.sources.byte_ranges import (
    list_file_blocks,
    build_byte_ranges,
    repartition_by_block,
)
from ratebook.sources.stage import flat_map_in_arrow, resolve_filesystem

LF, CRLF = "\n", "\r\n"
PART_BYTES = 16 << 20

# Matches a quoted field up to its closing quote. Valid in both Python and Java regex syntax.
OPEN_FIELD = r'(?<![^,\n])"(?:[^"]++|"")*+'

_RECORD = re.compile(rf'(?:[^"\n]++|{OPEN_FIELD}"?|")++'.encode())
_ALL_FIELDS_CLOSED = re.compile(rf'(?:[^"]++|{OPEN_FIELD}"|(?<=[^,\n])")*+'.encode())
_READ_BYTES = 1 << 20
_CASE = struct(cut=LONG, ends_inside=BooleanType())
_BLOCK_SUMMARY = struct(path=STRING, offset=LONG, between=_CASE, inside=_CASE)


def read_records(
    files: DataFrame, line_end: str = LF, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Read the non-empty records of `files` (path, size_bytes), returning its other columns and `record_text`.

    If `line_end` is CRLF, each record's trailing carriage return is stripped. Uncompressed files are read in
    parallel in ranges of about `part_bytes`. A `.gz` file is not splittable and is streamed by a single task.
    """
    if line_end not in (LF, CRLF):
        raise ValueError("line_end must be LF or CRLF")
    ranges = repartition_by_block(
        build_byte_ranges(files, _find_split_points(files, part_bytes)),
        "start",
        part_bytes,
    )
    passthrough_schema = files.drop("path", "size_bytes").schema
    read_batches = partial(_read_records_in_ranges, passthrough_schema.names, line_end)
    records = ranges.mapInArrow(
        read_batches,
        StructType(list(passthrough_schema)).add("record_text", BinaryType()),
    )
    return records.withColumn("record_text", col("record_text").cast("string"))


def _find_split_points(files: DataFrame, block_bytes: int) -> DataFrame:
    """Return the path and offset (`cut`) of a record-ending line feed, if any, in each block after the first.

    A block with the same end state for both start states resets the quote state. Others preserve or toggle it.
    """
    splittable = files.filter(
        (col("size_bytes") > block_bytes) & ~col("path").endswith(".gz")
    )
    summaries = flat_map_in_arrow(
        list_file_blocks(splittable, block_bytes),
        partial(_summarise_block, block_bytes),
        _BLOCK_SUMMARY,
    )
    file_window = Window.partitionBy("path").orderBy("offset")
    reset_count = count_if(
        col("between.ends_inside") == col("inside.ends_inside")
    ).over(file_window)
    toggle_count = count_if("between.ends_inside").over(
        Window.partitionBy("path", "settled").orderBy("offset")
    )
    states = summaries.withColumn("settled", reset_count).withColumn(
        "ends_inside", toggle_count % 2 == 1
    )
    split_point = when(
        lag("ends_inside").over(file_window), col("inside.cut")
    ).otherwise(col("between.cut"))
    return states.select("path", split_point.alias("cut")).filter(col("cut") >= 0)


def _summarise_block(block_bytes: int, path: str, offset: int) -> Iterator[dict]:
    """Summarise the lines that follow a block's line feeds. Blocks after the first are skipped if they have none."""
    filesystem, local_path = resolve_filesystem(path)
    with filesystem.open_input_file(local_path) as source:
        source.seek(offset)
        buffers = [source.read(block_bytes)]
        skipped_bytes = buffers[0].find(b"\n") + 1 if offset else 0
        if offset and not skipped_bytes:
            return
        for lookahead in iter(partial(source.read, 1 << 12), b""):
            line_tail, line_feed, _ = lookahead.partition(b"\n")
            buffers.append(line_tail + line_feed)
            if line_feed:
                break
    lines = b"".join(buffers)[skipped_bytes:]
    line_feed_offset = offset + skipped_bytes - 1
    quote_prefixed = b'"' + lines
    record_end = _RECORD.match(quote_prefixed).end()
    split_point = line_feed_offset + record_end if record_end < len(lines) else None
    yield {
        "path": path,
        "offset": offset,
        "between": (line_feed_offset, not _ALL_FIELDS_CLOSED.fullmatch(lines)),
        "inside": (split_point, not _ALL_FIELDS_CLOSED.fullmatch(quote_prefixed)),
    }


def _read_records_in_ranges(
    kept: list[str], line_end: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for index, byte_range in enumerate(
            batch.select(["path", "start", "stop"]).to_pylist()
        ):
            for records in _split_records(_read_range(**byte_range)):
                if line_end == CRLF:
                    records = [
                        record.removesuffix(b"\r")
                        for record in records
                        if record != b"\r"
                    ]
                passthrough_columns = {
                    name: pa.repeat(batch[name][index], len(records)) for name in kept
                }
                yield pa.record_batch(
                    passthrough_columns
                    | {"record_text": pa.array(records, pa.binary())}
                )


def _read_range(path: str, start: int, stop: int) -> Iterator[bytes]:
    filesystem, local_path = resolve_filesystem(path)
    if path.endswith(".gz"):
        with filesystem.open_input_stream(local_path, compression="gzip") as source:
            yield from iter(partial(source.read, _READ_BYTES), b"")
        return
    with filesystem.open_input_file(local_path) as source:
        for offset in range(start, stop, _READ_BYTES):
            yield source.read_at(min(_READ_BYTES, stop - offset), offset)


def _split_records(blocks: Iterable[bytes]) -> Iterator[list[bytes]]:
    """Yield batches of complete records, carrying any partial record over to the next block.

    An appended sentinel byte ensures that the last match is always the (possibly empty) partial record.
    """
    remainder, buffer = b"", bytearray()
    for block in blocks:
        buffer += block
        if len(buffer) > len(remainder):
            *records, tail_with_sentinel = _RECORD.findall(remainder + buffer + b"-")
            remainder = tail_with_sentinel[:-1]
            buffer = bytearray()
            yield records
    yield _RECORD.findall(remainder + buffer)
