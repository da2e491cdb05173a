"""Tokenise texts segment by segment, caching the results so that a repeated segment costs only a lookup."""

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratebook.llm.tasks import to_list_array
from ratebook.llm.words import concat_with_delimiters, mix64

# Tokenisation uses larger slices than usual, because more segments then repeat within a slice.
SLICE_BYTES = 4 << 20
_MAX_CACHE_BYTES = 48 << 20
_SLOT_BITS = 22
# Sized so that a batch of byte pairs still fits in the CPU cache when widened to indices.
_PAIRS_PER_BATCH = 1 << 15


class SegmentCache:
    """Caches the token ids of the first segments that a worker sees, which include all frequent ones.

    The cache is a hash table, so lookups do not slow down as it grows. A segment that hashes to an
    occupied slot is not cached.
    """

    def __init__(self):
        # Free slots point to entry 0, a sentinel that matches no segment.
        self._segments = pa.array([b""], pa.large_binary())
        self._ids = to_list_array(np.empty(0, np.int32), [0])

    def encode(
        self,
        data: bytes,
        text_starts: np.ndarray,
        split_mask: np.ndarray,
        tokenise: Callable[[pa.Array], pa.ListArray],
    ) -> pa.ListArray:
        """Return the token ids of the texts in `data`. `split_mask` flags the bytes that always start a new token."""
        is_start = np.append(split_mask, True)
        is_start[text_starts] = True
        starts = np.flatnonzero(is_start)
        buffers = [None, pa.py_buffer(starts), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(starts) - 1, buffers
        ).dictionary_encode()
        ids = self._look_up(segments.dictionary, tokenise).take(segments.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(starts, text_starts)), ids.values
        )

    def _look_up(
        self, distinct: pa.Array, tokenise: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        slots = _hash_to_slots(distinct)
        entries = self._entries.take(slots)
        misses = np.flatnonzero(
            pc.not_equal(self._segments.take(entries), distinct).to_numpy(
                zero_copy_only=False
            )
        )
        new_ids = tokenise(distinct.take(misses))
        indices = np.arange(len(distinct))
        indices[misses] = len(distinct) + np.arange(len(misses))
        ids = pa.concat_arrays([self._ids.take(entries), new_ids]).take(indices)
        if self._segments.nbytes + self._ids.nbytes < _MAX_CACHE_BYTES:
            to_cache = np.flatnonzero(entries == 0)
            self._entries[slots[to_cache]] = len(self._segments) + np.arange(
                len(to_cache)
            )
            self._segments = pa.concat_arrays([self._segments, distinct.take(to_cache)])
            self._ids = pa.concat_arrays([self._ids, ids.take(to_cache)])
        return ids

    @cached_property
    def _entries(self) -> np.ndarray:
        return np.zeros(1 << _SLOT_BITS, np.int32)


def _hash_to_slots(segments: pa.Array) -> np.ndarray:
    """Hash each segment to a slot, using its length and eight bytes each from its start, middle and end."""
    data, offsets = concat_with_delimiters(segments, after=bytes(8))
    uint64_view = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=1)
    lengths = np.diff(offsets) - 8
    hashes = lengths.astype(np.uint64)
    tail_offsets = np.maximum(lengths - 8, 0)
    for sample_offset in (0, tail_offsets // 2, tail_offsets):
        hashes = mix64(hashes) ^ uint64_view[offsets[:-1] + sample_offset]
    return (mix64(hashes) >> 64 - _SLOT_BITS).astype(np.intp)


def lookup_byte_pairs(data: bytes, table: np.ndarray) -> np.ndarray:
    """Look up [previous byte, current byte] in a 256 x 256 table for each byte. The first byte maps to True."""
    values = np.frombuffer(data, np.uint8)
    flags = np.ones(len(values), bool)
    for start in range(1, len(values), _PAIRS_PER_BATCH):
        batch = values[start - 1 : start + _PAIRS_PER_BATCH].astype(np.uint16)
        flags[start : start + _PAIRS_PER_BATCH] = table.take(
            batch[:-1] << 8 | batch[1:]
        )
    return flags
