"""Encode texts as SentencePiece ids and decode them again, without a shuffle."""

from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, make_valid_utf8

from ratebook.llm.character_map import CharacterMap
from ratebook.llm.piece_model import SPACE_MARK, PieceType, PieceModel
from ratebook.llm.piece_transducer import TEXT_START, PieceTransducer
from ratebook.llm.segments import SLICE_BYTES, SegmentCache, lookup_byte_pairs
from ratebook.llm.tasks import (
    to_list_array,
    map_partitions,
    map_slices,
    counts_to_offsets,
    run_starts,
    broadcast_by_value,
)
from ratebook.llm.words import concat_with_delimiters

_SEGMENTS_PER_BATCH = 20_000
_ROWS_PER_BATCH = 1_000
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Tokenise each row of `docs` as SentencePiece would, returning doc_id, ids, n_pieces and round_trip.

    round_trip is true if decoding the ids reproduces the text. It is false if the text contains U+2581,
    which decodes as a space, or is altered by the model's normalisation or lack of byte fallback.

    A null or empty text produces no ids. Invalid UTF-8 bytes are treated as U+FFFD. Rows are processed
    independently, so duplicate rows and null doc_ids are preserved.
    """
    codec = _broadcast_codec(docs.sparkSession, model_path)

    def encode_batch(batch: pa.RecordBatch) -> list:
        ids = codec.value.encode(batch["text"])
        round_trip = pc.equal(codec.value.decode(ids), batch["text"].fill_null(""))
        return [batch["doc_id"], ids, ids.value_lengths(), round_trip]

    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    schema = "doc_id long, ids array<int>, n_pieces long, round_trip boolean"
    return map_slices(texts, encode_batch, schema, max_bytes=SLICE_BYTES)


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each (doc_id, ids) row to (doc_id, text).

    Control pieces are dropped, and each invalid UTF-8 byte becomes U+FFFD. Null and out-of-vocabulary ids
    are treated as the unknown piece. A null list decodes to an empty string.
    """
    codec = _broadcast_codec(encoded.sparkSession, model_path)

    def decode_partition(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
                rows = batch.slice(start, _ROWS_PER_BATCH)
                yield rows["doc_id"], codec.value.decode(rows["ids"])

    ids_df = encoded.select(
        col("doc_id").cast("long"), coalesce("ids", array()).alias("ids")
    )
    return map_partitions(ids_df, decode_partition, "doc_id long, text string")


class PieceCodec:
    """Encodes and decodes Arrow columns. The transducer is compiled lazily, once per worker."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._memo = SegmentCache()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as ids. Consecutive unknown characters collapse into a single unknown piece."""
        if self._model.character_map:
            utf8_texts = texts.fill_null("").cast(pa.binary()).to_pylist()
            texts = pa.array(map(self._character_map.apply, utf8_texts), pa.string())
        if self._model.squeezes_spaces:
            texts = pc.utf8_rtrim(texts, f" {SPACE_MARK}")
        data, text_starts = concat_with_delimiters(texts, before=TEXT_START)
        ids = self._memo.encode(
            data,
            text_starts,
            lookup_byte_pairs(data, self._boundaries),
            self._shortest_paths,
        )
        is_unknown = ids.values.to_numpy() == self._model.unknown_id
        if not is_unknown.any():
            return ids
        text_indices = ids.value_parent_indices().to_numpy()
        keep_mask = ~is_unknown
        keep_mask[run_starts(text_indices, is_unknown)] = True
        return to_list_array(
            ids.values.filter(keep_mask),
            np.bincount(text_indices[keep_mask], minlength=len(texts)),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text."""
        vocab_size, flat_ids = (
            len(self._model.pieces),
            ids.flatten().fill_null(-1).to_numpy(),
        )
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < vocab_size), flat_ids, self._model.unknown_id
        )
        counts = ids.value_lengths().to_numpy()
        if self._model.adds_prefix or self._model.squeezes_spaces:
            for start, end in pairwise(counts_to_offsets(counts).tolist()):
                first_nonblank = next(
                    (i for i in range(start, end) if flat_ids[i] not in self._blanks),
                    end - 1,
                )
                flat_ids[start : first_nonblank + 1] += vocab_size
        joined = pc.binary_join(
            to_list_array(self._surfaces.take(flat_ids), counts), b""
        )
        return pa.array(map(_decode_utf8_lossy, joined.to_pylist()), pa.string())

    def _shortest_paths(self, segments: pa.Array) -> pa.ListArray:
        encode = self._transducer.encode
        encoded_batches = []
        for start in range(0, len(segments) + 1, _SEGMENTS_PER_BATCH):
            batch = segments.slice(start, _SEGMENTS_PER_BATCH).to_pylist()
            paths = (
                encode(segment.decode(errors="surrogateescape")) for segment in batch
            )
            encoded_batches.append(pa.array(paths, pa.list_(pa.int32())))
        return pa.concat_arrays(encoded_batches)

    @cached_property
    def _character_map(self) -> CharacterMap:
        return CharacterMap(self._model.character_map)

    @cached_property
    def _transducer(self) -> PieceTransducer:
        return PieceTransducer(self._model)

    @cached_property
    def _boundaries(self) -> np.ndarray:
        return self._transducer.forced_boundaries()

    @cached_property
    def _blanks(self) -> set[int]:
        """Ids of the pieces to skip when locating the start of the decoded text."""
        skipped_text = SPACE_MARK if self._model.squeezes_spaces else None
        pieces = enumerate(self._model.pieces)
        return {
            piece_id
            for piece_id, piece in pieces
            if piece.kind == PieceType.CONTROL or piece.text == skipped_text
        }

    @cached_property
    def _surfaces(self) -> pa.Array:
        """The decoded bytes of every piece, followed by the start-of-text variants without a leading space."""

        def to_bytes(text: str, kind: PieceType) -> bytes:
            if kind == PieceType.BYTE:
                return bytes([int(text[1:-1], 16)])
            special_surfaces = {
                PieceType.CONTROL: b"",
                PieceType.UNKNOWN: self._model.unknown_surface,
            }
            return special_surfaces.get(kind, text.replace(SPACE_MARK, " ").encode())

        surfaces = [to_bytes(text, kind) for text, _, kind in self._model.pieces]
        return pa.array(
            surfaces
            + [
                to_bytes(text.removeprefix(SPACE_MARK), kind)
                for text, _, kind in self._model.pieces
            ]
        )


def _decode_utf8_lossy(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


def _broadcast_codec(spark: SparkSession, model_path: str) -> Broadcast:
    return broadcast_by_value(
        spark, PieceCodec(PieceModel.parse(Path(model_path).read_bytes()))
    )
