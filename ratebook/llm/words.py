"""Vectorized tokenization of text batches into arrays of byte offsets and 64-bit fingerprints."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratebook.llm.tasks import counts_to_offsets, ragged_indices

_ALL_BYTES = bytes(range(256))
_SPACE_BYTE = ord(" ")

# Each translation table normalizes bytes and maps every word delimiter to a space.
CASE_SENSITIVE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWER_CASE_TABLE = CASE_SENSITIVE_TABLE.lower()
ALPHANUMERIC_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE_BYTE
    for byte in _ALL_BYTES.lower()
)

_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def concat_with_delimiters(
    texts: pa.Array, before: bytes = b"", after: bytes = b""
) -> tuple[bytes, np.ndarray]:
    """Wrap each text in delimiters and return the concatenated UTF-8 bytes and offsets. Nulls are treated as empty."""
    delimiters = [
        pa.scalar(delimiter, pa.large_binary()) for delimiter in (before, after, b"")
    ]
    delimited = pc.binary_join_element_wise(
        delimiters[0], texts.cast(pa.large_binary()).fill_null(b""), *delimiters[1:]
    )
    _, offsets, data = delimited.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(delimited) + 1)
    return data[: offsets[-1]].to_pybytes(), offsets


class Words:
    """A tokenized batch of texts, with words indexed consecutively across the batch.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` has `counts[t]` words starting at index `first[t]`,
    and its bytes start at offset `text_starts[t]`.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes):
        data, self.text_starts = concat_with_delimiters(texts, after=b" ")
        self.data = data.translate(translation_table) + b" " * 8
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(self.data, np.uint8) != _SPACE_BYTE, prepend=False)
        )
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        hashes = mix64(
            self._leading_bytes(self.starts, np.minimum(lengths, 8))
        ) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        if len(long_words):
            block_counts = (lengths[long_words] - 1) // 8
            group_indices, positions = ragged_indices(block_counts)
            word_indices = long_words[group_indices]
            block_offsets = 8 * (positions + 1)
            blocks = self._leading_bytes(
                self.starts[word_indices] + block_offsets,
                np.minimum(lengths[word_indices] - block_offsets, 8),
            )
            hashes[long_words] += np.add.reduceat(
                mix64(blocks + block_offsets.view(np.uint64) * _HASH_BASE),
                counts_to_offsets(block_counts)[:-1],
            )
        return mix64(hashes)

    def prefix_hashes(self, word_indices: np.ndarray, size: int) -> np.ndarray:
        """Hash the first `size` bytes (at most 8) of the given words, which must be at least that long."""
        return mix64(self._leading_bytes(self.starts[word_indices], size))

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of every window of `width` consecutive words within a single text."""
        return np.flatnonzero(
            self.owners[width - 1 :]
            == self.owners[: max(len(self.owners) - width + 1, 0)]
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle start indices and widths. A non-empty text shorter than `width` words yields one shingle."""
        widths = np.clip(self.counts, 1, width)
        text_indices, positions = ragged_indices(self.counts - widths + 1)
        return self.first[text_indices] + positions, widths[text_indices]

    def fingerprints(
        self, start_indices: np.ndarray, widths: np.ndarray | int
    ) -> np.ndarray:
        """Hash the given word n-grams. Each hash depends only on the words and their order."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64(
            (prefix_sums[start_indices + widths] - prefix_sums[start_indices])
            * inverse_powers[start_indices]
        )

    def phrase(self, start_index: int, width: int) -> bytes:
        """Return `width` words starting at `start_index`, joined by single spaces."""
        return b" ".join(
            self.data[
                self.starts[start_index] : self.ends[start_index + width - 1]
            ].split()
        )

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        def compute_powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(self.starts), base, np.uint64))

        prefix_sums = np.zeros(len(self.starts) + 1, np.uint64)
        np.cumsum(self.hashes * compute_powers(_HASH_BASE), out=prefix_sums[1:])
        return prefix_sums, compute_powers(pow(_HASH_BASE, -1, 1 << 64))

    def _leading_bytes(
        self, offsets: np.ndarray, byte_counts: np.ndarray | int
    ) -> np.ndarray:
        sliding_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return sliding_view[offsets] & _LOW_BYTE_MASKS[byte_counts]
