"""Write a corpus as compressed token id files ordered by doc_id, and read them back.

A folder contains `shards/*.tokens` and a Parquet table `manifest` that lists the shards in order. Only listed
shards are read, and Spark commits the manifest, so orphan files from failed or duplicate task attempts are
ignored.

A shard consists of `MAGIC` followed by sections, each prefixed with its length as a little-endian 32-bit
integer: first the zlib-compressed document index, then the `range_coder` blocks.
"""

import json
import math
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import cached_property, partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, make_valid_utf8, xxhash64
from tokenizers import Tokenizer

from ratebook.frames import total
from ratebook.llm.plain_words import plain_word_mask, encode_plain, supports_plain_words
from ratebook.llm.range_coder import (
    BLOCK_IDS,
    CorruptBlockError,
    count_ids,
    decode_blocks,
    encode_blocks,
)
from ratebook.llm.segments import SLICE_BYTES, SegmentCache, lookup_byte_pairs
from ratebook.llm.tasks import (
    to_list_array,
    map_partitions,
    counts_to_offsets,
    broadcast_by_value,
    slice_batches,
    iter_tuples,
)
from ratebook.llm.words import concat_with_delimiters
from ratebook.sources.folders import Folder
from ratebook.sources.stage import resolve_filesystem

MAGIC = b"TOKENS01"
SHARD_IDS = 1024 * BLOCK_IDS

_INDEX = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
_MANIFEST = "part int, shard int, name string, n_docs long, n_tokens long, n_bytes long"
_SEGMENTS_AT_ONCE = 2_000
# The number of decoding steps is independent of the block count, so each task decodes its shards in batches.
_BLOCKS_AT_ONCE = 2048
_IDS_PER_READER = 4 * SHARD_IDS
# False for the second-to-last byte of any non-ASCII whitespace character.
_OUTSIDE_WIDE_SPACES = bytes(byte not in b"\x80\x81\x9a\xc2" for byte in range(256))


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_ids: int = SHARD_IDS,
) -> DataFrame:
    """Tokenise `docs`, append `end_id` to each, write them to a new `folder` and return the manifest.

    `tokenizer_path` points to a `tokenizers` JSON file; no special tokens are added. Each shard contains
    whole documents totalling about `shard_ids` tokens.

    Null text is treated as empty and produces only the end id. Invalid UTF-8 is replaced with U+FFFD. Every
    row is written: null doc_ids sort first, and rows that share a doc_id are ordered by a hash of their text.
    """
    spark = docs.sparkSession
    target = Folder(spark, folder)
    encoder = broadcast_by_value(
        spark, TextEncoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    )
    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    sort_keys = [col("doc_id"), xxhash64("text")]
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    manifest = map_partitions(
        sorted_texts,
        partial(_write_shards, target.uri, encoder, end_id, shard_ids),
        _MANIFEST,
    )
    manifest.write.parquet(f"{target.uri}/manifest")
    return _read_manifest(spark, target)


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Decode a folder into doc_id, start, n_tokens, ids_crc32 and, if `with_ids` is set, ids.

    start is the total token count of all preceding documents. ids_crc32 is the CRC-32 of a document's ids as
    little-endian 32-bit integers. A corrupt shard fails the job with `CorruptBlockError`.
    """
    source = Folder(spark, folder)
    shards = _assign_shards_to_tasks(_read_manifest(spark, source))
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (
        ", ids array<int>" if with_ids else ""
    )
    return map_partitions(shards, partial(_read_shards, source.uri, with_ids), schema)


class TextEncoder:
    """Caching encoder that produces the same ids as `tokenizers`, calling it only for uncached segments."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        config = json.loads(tokenizer_json)
        self._boundaries = _build_safe_boundary_table(config)
        self._takes_plain_words = self._boundaries.any() and supports_plain_words(
            config
        )
        self._memo = SegmentCache()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        data, text_starts = concat_with_delimiters(texts)
        is_boundary = lookup_byte_pairs(data, self._boundaries)
        # Don't split between non-ASCII whitespace and the whitespace that follows it.
        is_boundary[2:] &= np.frombuffer(data.translate(_OUTSIDE_WIDE_SPACES), bool)[
            :-2
        ]
        # Split between a newline and the next word only if no whitespace precedes the newline.
        is_boundary[1:] &= is_boundary[:-1] | (
            np.frombuffer(data, np.uint8)[:-1] != ord("\n")
        )
        return self._memo.encode(data, text_starts, is_boundary, self._encode_segments)

    def _encode_segments(self, segments: pa.Array) -> pa.ListArray:
        if not self._takes_plain_words:
            return self._split_and_encode(segments)
        is_plain = plain_word_mask(segments)
        plain_words = segments.filter(is_plain)
        other_segments = segments.filter(~is_plain)
        ids = pa.concat_arrays(
            [
                encode_plain(self._tokenizer, plain_words),
                self._split_and_encode(other_segments),
            ]
        )
        return ids.take(
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_words) + np.cumsum(~is_plain)
            )
            - 1
        )

    def _split_and_encode(self, segments: pa.Array) -> pa.ListArray:
        encoded_batches = []
        for start in range(0, len(segments) + 1, _SEGMENTS_AT_ONCE):
            batch = (
                segments.slice(start, _SEGMENTS_AT_ONCE)
                .cast(pa.large_string())
                .to_pylist()
            )
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            counts = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            )
            encoded_batches.append(
                to_list_array(np.array(encoding.ids, np.int32), counts)
            )
        return pa.concat_arrays(encoded_batches)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _build_safe_boundary_table(config: dict) -> np.ndarray:
    """Build a lookup table of byte pairs the standard ByteLevel pre-tokenizer splits. `encode` handles exceptions.

    For other tokenizers the table is all False, so they receive whole texts.
    """
    table = np.zeros((256, 256), bool)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens") or []
    is_standard = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    is_context_sensitive = any(
        token["lstrip"] or token["rstrip"] or token["single_word"]
        for token in added_tokens
    )
    if is_standard and not (
        pre_tokenizer["add_prefix_space"]
        or config.get("normalizer")
        or is_context_sensitive
    ):
        table[ord("!") :, list(b" \t\r\n")] = True
        table[
            np.ix_(
                list(string.ascii_letters.encode()), list(string.punctuation.encode())
            )
        ] = True
        table[ord("\n"), list(string.ascii_letters.encode())] = True
        for token in added_tokens:
            token_bytes = list(token["content"].encode())
            table[token_bytes[:-1], token_bytes[1:]] = False
    return table


def _read_manifest(spark: SparkSession, folder: Folder) -> DataFrame:
    return spark.read.schema(_MANIFEST).parquet(f"{folder.literal}/manifest")


def _with_start_offsets(manifest: DataFrame) -> DataFrame:
    """Add each shard's start offset using a two-level prefix sum. The global window has one row per write task."""

    def sum_preceding_tokens(window: Window):
        return coalesce(
            F.sum("n_tokens").over(window.rowsBetween(Window.unboundedPreceding, -1)),
            lit(0),
        )

    partitions = manifest.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    partitions = partitions.select(
        "part", sum_preceding_tokens(Window.orderBy("part")).alias("start")
    )
    offset_in_partition = sum_preceding_tokens(
        Window.partitionBy("part").orderBy("shard")
    )
    return manifest.join(partitions, "part").withColumn(
        "start", col("start") + offset_in_partition
    )


def _assign_shards_to_tasks(manifest: DataFrame) -> DataFrame:
    """Return each shard's name and start, repartitioned to balance token counts across tasks and use all cores."""
    num_cores = manifest.sparkSession.sparkContext.defaultParallelism
    total_tokens = manifest.agg(total("n_tokens")).first()[0] or 1
    num_tasks = num_cores * math.ceil(total_tokens / (num_cores * _IDS_PER_READER))
    partition_id = floor(col("start") / math.ceil(total_tokens / num_tasks)).cast("int")
    return (
        _with_start_offsets(manifest)
        .select("name", "start")
        .repartitionById(num_tasks, partition_id)
    )


def _write_shards(
    folder: str,
    encoder: Broadcast,
    end_id: int,
    shard_ids: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list]:
    filesystem, path = resolve_filesystem(f"{folder}/shards")
    part = TaskContext.get().partitionId()
    for shard, (index, ids) in enumerate(
        _build_shards(encoder.value, end_id, shard_ids, batches)
    ):
        sections = [zlib.compress(index.tobytes()), *encode_blocks(ids)]
        data = MAGIC + b"".join(
            len(section).to_bytes(4, "little") + section for section in sections
        )
        name = f"{part:07}-{shard:05}-{uuid.uuid4().hex}.tokens"
        filesystem.create_dir(path)
        with filesystem.open_output_stream(f"{path}/{name}") as output:
            output.write(data)
        yield [
            [value] for value in (part, shard, name, len(index), len(ids), len(data))
        ]


def _build_shards(
    encoder: TextEncoder, end_id: int, shard_ids: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    index, ids = bytearray(), bytearray()
    for docs in slice_batches(batches, "text", min(SLICE_BYTES, shard_ids)):
        encoded = encoder.encode(docs["text"])
        ids += (
            np.insert(encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], end_id)
            .astype("<u4")
            .tobytes()
        )
        index_columns = [
            docs["doc_id"].fill_null(0),
            docs["doc_id"].is_valid(),
            encoded.value_lengths().to_numpy() + 1,
        ]
        index += np.rec.fromarrays(index_columns, _INDEX).tobytes()
        if len(ids) >= 4 * shard_ids:
            yield np.frombuffer(index, _INDEX), np.frombuffer(ids, "<u4")
            index, ids = bytearray(), bytearray()
    if index:
        yield np.frombuffer(index, _INDEX), np.frombuffer(ids, "<u4")


class _Shard(NamedTuple):
    name: str
    start: int
    documents: np.ndarray
    blocks: list[bytes]


def _read_shards(
    folder: str, with_ids: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    for shards in _batch_shards(
        _open_shard(folder, name, start) for name, start in iter_tuples(batches, "name")
    ):
        yield from map(
            partial(_shard_to_columns, with_ids), shards, _decode_shards(shards)
        )


def _open_shard(folder: str, name: str, start: int) -> _Shard:
    filesystem, path = resolve_filesystem(f"{folder}/shards/{name}")
    with filesystem.open_input_stream(path) as source:
        data = source.readall()
    sections, offset = [], len(MAGIC)
    try:
        while offset < len(data):
            section_start = offset + 4
            offset = section_start + int.from_bytes(
                data[offset:section_start], "little"
            )
            sections.append(data[section_start:offset])
        compressed_index, *blocks = sections
        index = np.frombuffer(zlib.decompress(compressed_index), _INDEX)
    except (zlib.error, ValueError) as error:
        raise CorruptBlockError(f"{name}: {error}") from error
    if not data.startswith(MAGIC) or index["n_tokens"].sum() != count_ids(blocks):
        raise CorruptBlockError(f"{name} is no complete shard")
    return _Shard(name, start, index, blocks)


def _batch_shards(shards: Iterable[_Shard]) -> Iterator[list[_Shard]]:
    """Batch consecutive shards up to `_BLOCKS_AT_ONCE` blocks in total. An oversized shard gets its own batch."""
    batch, num_blocks = [], 0
    for shard in shards:
        if batch and num_blocks + len(shard.blocks) > _BLOCKS_AT_ONCE:
            yield batch
            batch, num_blocks = [], 0
        batch.append(shard)
        num_blocks += len(shard.blocks)
    if batch:
        yield batch


def _decode_shards(shards: list[_Shard]) -> list[np.ndarray]:
    """Decode each shard's token ids. On failure, retry the shards individually so the error names the corrupt one."""
    try:
        ids = decode_blocks([block for shard in shards for block in shard.blocks])
    except ValueError as error:
        if len(shards) == 1:
            raise CorruptBlockError(f"{shards[0].name}: {error}") from error
        return [_decode_shards([shard])[0] for shard in shards]
    return np.split(
        ids, counts_to_offsets([count_ids(shard.blocks) for shard in shards])[1:-1]
    )


def _shard_to_columns(with_ids: bool, shard: _Shard, ids: np.ndarray) -> list:
    counts = shard.documents["n_tokens"].copy()
    offsets = counts_to_offsets(counts)
    doc_ids = pa.array(
        shard.documents["doc_id"].copy(), mask=~shard.documents["has_id"]
    )
    columns = [
        doc_ids,
        shard.start + offsets[:-1],
        counts,
        list(map(zlib.crc32, np.split(ids, offsets[1:-1]))),
    ]
    return [*columns, to_list_array(ids.view("<i4"), counts)] if with_ids else columns
