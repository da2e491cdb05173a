"""Shingle sets and their one-permutation MinHash sketches."""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from ratebook.llm.tasks import counts_to_offsets, run_starts
from ratebook.llm.words import LOWER_CASE_TABLE, Words, mix64


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH over shingles of `shingle_words` words, with a Jaccard similarity threshold of `percent`.

    With the default bands, the probability that a pair shares no bucket (a false negative) is two in a million
    at exactly 75% similarity and five in a billion at 80%.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 48
    band_size: int = 5

    @property
    def bins(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_size

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes in one flat array, and the count per text."""
        words = Words(texts, LOWER_CASE_TABLE)
        starts, widths = words.shingles(self.shingle_words)
        text_indices = words.owners[starts]
        shingles = words.fingerprints(starts, widths)
        for start, end in pairwise(
            [*run_starts(text_indices).tolist(), len(text_indices)]
        ):
            shingles[start:end].sort()
        unique_indices = run_starts(text_indices, shingles)
        return shingles[unique_indices], np.bincount(
            text_indices[unique_indices], minlength=len(texts)
        )

    def signatures(self, shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Compute one signature per set: the minimum hash in each of `bins` equal parts of the hash range.

        An empty bin copies the first non-empty bin in its own random probe sequence, following the optimal
        densification of Shrivastava (2017). An empty set gets an all-zero signature.
        """
        set_indices = np.repeat(np.arange(len(counts)), counts)
        bins = ((shingles >> 32) * self.bins >> 32).view(np.int64)
        min_indices = run_starts(set_indices, bins)
        set_indices = set_indices[min_indices]
        bins = bins[min_indices]
        signatures = np.zeros((len(counts), self.bins), np.uint64)
        signatures[set_indices, bins] = shingles[min_indices]

        n_filled = np.bincount(set_indices, minlength=len(counts))
        offsets = counts_to_offsets(n_filled)
        for row in np.flatnonzero((n_filled > 0) & (n_filled < self.bins)):
            source_bins = (
                self._probes[bins[offsets[row] : offsets[row + 1]]].min(axis=0)
                % self.bins
            )
            signatures[row] = signatures[row, source_bins]
        return signatures

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band of each signature to an LSH bucket. Different bands never share a bucket."""
        salted_hashes = mix64(signatures + mix64(np.arange(self.bins, dtype=np.uint64)))
        return (
            salted_hashes.reshape(-1, self.bands, self.band_size)
            .sum(axis=2)
            .view(np.int64)
        )

    @cached_property
    def _probes(self) -> np.ndarray:
        """The densification lookup table, where entry [source, target] is `step * bins + source`.

        `step` is the source bin's position in the target bin's probe sequence, which starts at the target itself.
        """
        sort_keys = mix64(np.arange(1, self.bins**2 + 1, dtype=np.uint64)).reshape(
            self.bins, self.bins
        )
        np.fill_diagonal(sort_keys, 0)
        steps = sort_keys.argsort(axis=0).argsort(axis=0)
        return (steps * self.bins + np.arange(self.bins)[:, None]).astype(
            np.min_scalar_type(self.bins**2)
        )
