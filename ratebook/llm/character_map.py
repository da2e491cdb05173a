"""SentencePiece normalisation rules, such as NFKC, applied as a deterministic transducer over bytes.

The model stores the rules as a double-array trie whose final states point to their replacements.
"""

import re

import numpy as np

_LABEL_MASK = 0x800000FF
_MAX_CACHED_RUNS = 100_000


class CharacterMap:
    """Replaces the longest match at each position, processing only runs of bytes that could match a rule."""

    def __init__(self, charsmap: bytes):
        trie_size = int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap, "<u4", trie_size // 4, offset=4).astype(
            np.int64
        )
        targets = np.arange(len(units)) ^ (units >> 10 << ((units & 512) >> 6))
        self._units = units.tolist()
        self._targets = targets.tolist()
        self._outputs = charsmap[4 + trie_size :]
        self._rewritten: dict[bytes, bytes] = {}

        def get_outgoing_arcs(states: np.ndarray) -> np.ndarray:
            indices = states[:, None] ^ np.arange(1, 256)
            return indices[units[indices] & _LABEL_MASK == np.arange(1, 256)]

        arcs = get_outgoing_arcs(targets[:1])
        continuation_bytes = set(range(0x80, 0xC0))
        single_byte_rules = bytes((units[arcs[units[arcs] & 256 > 0]] & 255).tolist())
        while len(arcs := get_outgoing_arcs(np.unique(targets[arcs]))):
            continuation_bytes.update((units[arcs] & 255).tolist())
        continuation_class = re.escape(bytes(sorted(continuation_bytes)))
        self._runs = re.compile(
            b"[^%s]?[%s]+|[\xff%s]"
            % (continuation_class, continuation_class, re.escape(single_byte_rules))
        )

    def apply(self, text: bytes) -> bytes:
        """Apply all normalisation rules to UTF-8 text."""
        return self._runs.sub(
            lambda match: self._rewritten.get(match[0]) or self._rewrite(match[0]), text
        )

    def _rewrite(self, run: bytes) -> bytes:
        pieces, start = [], 0
        while start < len(run):
            output, start = self._longest_match(run, start)
            pieces.append(output)
        if len(self._rewritten) < _MAX_CACHED_RUNS:
            self._rewritten[run] = b"".join(pieces)
        return b"".join(pieces)

    def _longest_match(self, run: bytes, start: int) -> tuple[bytes, int]:
        state = self._targets[0]
        match = (run[start : start + 1], start + 1)
        for pos in range(start, len(run)):
            arc = state ^ run[pos]
            if not run[pos] or self._units[arc] & _LABEL_MASK != run[pos]:
                break
            state = self._targets[arc]
            if self._units[arc] & 256:
                offset = self._units[state] & 0x7FFFFFFF
                match = self._outputs[offset : self._outputs.index(0, offset)], pos + 1
        return match
