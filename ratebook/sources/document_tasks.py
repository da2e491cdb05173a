"""Executor-side document reading: split a document body, file or byte range into pieces."""

import codecs
import gzip
import json
import math
import pickle
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import batched, chain
from tempfile import SpooledTemporaryFile

import pyarrow as pa
from pyspark.sql.types import ArrayType, MapType, StructType

from ratebook.schemas import LONG, STRING, TIMESTAMP_NTZ, struct
from ratebook.sources.json_pieces import CONTINUED, cut_into_pieces
from ratebook.sources.stage import get_modification_time, resolve_filesystem

# The two top-level arrays of a rate document.
SEGMENTS = "in_network"
REFERENCES = "provider_references"

NO_SEGMENTS_ERROR = f"no {SEGMENTS} array"
LOCATION = struct(path=STRING, size_bytes=LONG, modified_at=TIMESTAMP_NTZ)

# Covers the piece kinds from `json_pieces`, plus 'large': a document at `location` deferred to the second pass.
PIECE_SCHEMA = struct(
    data_file=STRING,
    part=LONG,
    kind=STRING,
    section=STRING,
    position=LONG,
    segment_type=STRING,
    member_no=LONG,
    chunk_no=LONG,
    elements=STRING,
    outline=STRING,
    scalars=STRING,
    counts=MapType(STRING, LONG),
    text_size=LONG,
    final_members=ArrayType(LONG),
    error=STRING,
    location=StructType(list(LOCATION)).add("gzipped", "boolean"),
)

_GZIP_MAGIC = b"\x1f\x8b"
_READ_BYTES = 1 << 20
_PIECES_PER_PAGE = 64


@dataclass(frozen=True)
class DocumentSplitter:
    """Splits documents, buffering about `part_bytes` of text at a time and spilling larger ones to `scratch`."""

    chunk_size: int
    part_bytes: int
    scratch: str
    with_chunks: bool = True

    def __post_init__(self) -> None:
        if min(self.chunk_size, self.part_bytes) < 1:
            raise ValueError("chunk_size and part_bytes must be at least 1")

    def begin_body(self, data_file: str, body: str | None) -> Iterable[dict]:
        """Split a small body into pieces, or write a large one to a scratch file for the second pass."""
        body = body or ""
        if len(body) <= self.part_bytes:
            return self._cut_small(data_file, [body])
        blocks = (
            body[start : start + _READ_BYTES].encode()
            for start in range(0, len(body), _READ_BYTES)
        )
        return _defer_large_file(data_file, self._save(blocks))

    def begin_file(self, data_file: str, **location) -> Iterable[dict]:
        """Split a file into pieces if its uncompressed text is small, or defer it to the second pass."""
        size = location["size_bytes"]
        try:
            blocks = _read_range(0, size, **location)
            if size > self.part_bytes:
                return _defer_large_file(
                    data_file,
                    self._save(blocks) if _is_gzipped(**location) else location,
                )
            buffered_blocks, buffered_bytes = [], 0
            for block in blocks:
                buffered_blocks.append(block)
                buffered_bytes += len(block)
                if buffered_bytes > self.part_bytes:
                    return _defer_large_file(data_file, location, gzipped=True)
            return self._cut_small(
                data_file, codecs.iterdecode(buffered_blocks, "utf-8")
            )
        except ValueError as error:
            return [{"data_file": data_file, "kind": "part", "error": str(error)}]

    def cut_range(
        self, data_file: str, start: int, stop: int, **location
    ) -> Iterator[dict]:
        """Split a byte range into pieces.

        The range is wrapped in brackets to form a standalone document, which is valid if and only if
        the range was valid in its original context.
        """
        prefix = f"{{{json.dumps(CONTINUED)}:[" if start > 0 else ""
        suffix = "]}" if stop < location["size_bytes"] else ""
        text = codecs.iterdecode(_read_range(start, stop, **location), "utf-8")
        return self._cut(
            data_file, start, chain([prefix], text, [suffix]), self.part_bytes
        )

    def _cut(
        self, data_file: str, part: int, text: Iterable[str], buffer_limit: float
    ) -> Iterator[dict]:
        for piece in cut_into_pieces(
            iter(text), (SEGMENTS, REFERENCES), self.chunk_size, buffer_limit
        ):
            if self.with_chunks or piece["kind"] != "chunk":
                piece.update(data_file=data_file, part=part)
                yield piece

    def _cut_small(self, data_file: str, text: Iterable[str]) -> Iterator[dict]:
        """Split a small document, buffering its pieces until it is fully validated and spilling to disk if needed."""
        with SpooledTemporaryFile(_READ_BYTES) as spool:
            page_count = 0
            for page in batched(
                self._cut(data_file, 0, text, math.inf), _PIECES_PER_PAGE
            ):
                pickle.dump(page, spool)
                page_count, summary = page_count + 1, page[-1]
            if "error" not in summary and SEGMENTS not in summary["counts"]:
                summary["error"] = NO_SEGMENTS_ERROR
            if "error" in summary:
                yield summary
                return
            spool.seek(0)
            for _ in range(page_count):
                yield from pickle.load(spool)

    def _save(self, blocks: Iterable[bytes]) -> dict:
        """Write blocks to a scratch file and return its location. Unique names keep task attempts from colliding."""
        path = f"{self.scratch}/{uuid.uuid4().hex}.json"
        filesystem, local_path = resolve_filesystem(path)
        with filesystem.open_output_stream(local_path) as sink:
            sink.writelines(blocks)
        info = filesystem.get_file_info(local_path)
        return {
            "path": path,
            "size_bytes": info.size,
            "modified_at": get_modification_time(info),
        }


def _defer_large_file(
    data_file: str, location: dict, gzipped: bool = False
) -> list[dict]:
    return [
        {
            "data_file": data_file,
            "kind": "large",
            "location": location | {"gzipped": gzipped},
        }
    ]


def _open_unchanged(path: str, size_bytes: int, modified_at: datetime) -> pa.NativeFile:
    filesystem, local_path = resolve_filesystem(path)
    info = filesystem.get_file_info(local_path)
    if not info.is_file or (info.size, get_modification_time(info)) != (
        size_bytes,
        modified_at,
    ):
        raise ValueError("the file was changed or removed after it was listed")
    return filesystem.open_input_file(local_path)


def _is_gzipped(**location) -> bool:
    with _open_unchanged(**location) as source:
        return source.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC


def _read_range(start: int, stop: int, **location) -> Iterator[bytes]:
    """Yield a byte range in blocks, or the whole decompressed file if it is gzipped and `start` is 0.

    Corrupt, changed or missing files raise ValueError. Storage errors propagate so that Spark retries the task.
    """
    with _open_unchanged(**location) as source:
        if start == 0 and source.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC:
            source.seek(0)
            try:
                yield from iter(
                    partial(gzip.GzipFile(fileobj=source).read, _READ_BYTES), b""
                )
            except (gzip.BadGzipFile, EOFError, zlib.error) as error:
                raise ValueError(f"broken gzip data: {error}") from error
        else:
            for offset in range(start, stop, _READ_BYTES):
                yield source.read_at(min(_READ_BYTES, stop - offset), offset)
