"""SentencePiece as a weighted finite-state transducer over the tropical semiring (min, +).

Three automata are lazily composed with the input, so only reachable states are materialised:

- the normaliser, a deterministic transducer that adds the dummy prefix and rewrites spaces, applied after
  the model's `character_map`, if any;
- the lexicon, the closure of a trie of pieces, with byte fallback arcs for out-of-vocabulary characters;
- the grammar, an acceptor whose state is the previous piece.

In a unigram model, an arc's weight is its piece's negative log probability, and the grammar accepts everything.
BPE merges are not additive, so per-piece weights cannot reproduce them. However, a sequence is a valid BPE
output if and only if every adjacent pair is, so for BPE the grammar accepts only those pairs.
"""

from math import inf
from typing import NamedTuple

import numpy as np

from ratebook.llm.piece_model import SPACE_MARK, PieceType, PieceModel

# Start-of-text sentinel. This byte never occurs in valid UTF-8 and decodes to a lone surrogate.
TEXT_START = b"\xff"
_START_SYMBOL = TEXT_START.decode(errors="surrogateescape")

_INSIDE, _AT_START, _AFTER_SPACE = range(3)
_MAX_CACHED_PAIRS = 500_000


class _Arc(NamedTuple):
    """A path through the lexicon. `stages` holds each merge's score and the first and last symbols before it."""

    ids: tuple[int, ...]
    weight: float
    stages: list[tuple[float, str, str]]
    may_follow: dict[int, bool]


class PieceTransducer:
    """A SentencePiece model compiled to a transducer."""

    def __init__(self, model: PieceModel):
        self._is_bpe = model.is_bpe
        self._scores = {
            piece.text: piece.score
            for piece in model.pieces
            if piece.kind == PieceType.NORMAL
        }
        self._normaliser = _compile_normaliser(model)
        indexed_pieces = list(enumerate(model.pieces))
        self._byte_ids = {
            int(piece.text[1:-1], 16): piece_id
            for piece_id, piece in indexed_pieces
            if piece.kind == PieceType.BYTE
        }
        self._unknown_id = model.unknown_id
        self._fallback_score = min(self._scores.values(), default=0.0) - 10
        self._pairs_left = _MAX_CACHED_PAIRS

        # Each trie node is a pair: its children keyed by character, and the arc back to the root, if any.
        self._root = {}
        for piece_id, piece in indexed_pieces:
            if piece.kind == PieceType.NORMAL:
                self._add(piece.text, (piece_id,), piece.score)

    def encode(self, segment: str) -> list[int]:
        """Return the token ids on the shortest path through the composition of `segment` with the three automata."""
        text = self._normalise(segment)
        # The states at each position, as (distance from the start, last arc, previous state).
        lattice = [[(0.0, None, None)], *([None] * len(text))]
        for start, symbol in enumerate(text):
            states, lattice[start] = lattice[start], None
            if not states:
                continue
            if len(states) > 1:
                states.sort(key=lambda state: state[0])
            node = self._root.get(symbol)
            children, arc = node if node and node[1] else self._add_fallback(symbol)
            end = start + 1
            while True:
                for state in states if arc else ():
                    allowed = arc.may_follow.get(id(state[1]))
                    if (
                        allowed
                        or allowed is None
                        and self._grammar_allows(state[1], arc)
                    ):
                        lattice[end] = [
                            *(lattice[end] or ()),
                            (state[0] + arc.weight, arc, state),
                        ]
                        break
                if not (node := children.get(text[end : end + 1])):
                    break
                (children, arc), end = node, end + 1

        reversed_ids = []
        _, arc, prev_state = min(lattice[-1], key=lambda state: state[0])
        while arc:
            reversed_ids += arc.ids[::-1]
            _, arc, prev_state = prev_state
        return reversed_ids[::-1]

    def forced_boundaries(self) -> np.ndarray:
        """Return a lookup table of the byte pairs between which all paths converge, so text can be split there.

        A pair qualifies if no piece contains it and its first byte leaves the normaliser in the `_INSIDE` state.
        """
        table = np.ones((256, 256), bool)
        table[:, 0x80:0xC0] = table[[TEXT_START[0], ord(" ")]] = False
        for text in self._scores:
            piece_bytes = list(text.replace(SPACE_MARK, " ").encode())
            table[piece_bytes[:-1], piece_bytes[1:]] = False
        first_byte, *_, last_byte = SPACE_MARK.encode()
        table[:, first_byte] &= table[:, ord(" ")]
        table[last_byte] = False
        return table

    def _normalise(self, segment: str) -> str:
        output, state = [], _INSIDE
        for symbol in segment:
            arcs, prefix = self._normaliser[state]
            emitted, state = arcs.get(symbol) or (prefix + symbol, _INSIDE)
            output.append(emitted)
        return "".join(output)

    def _add(self, text: str, ids: tuple[int, ...], score: float) -> list:
        node = [self._root, None]
        for symbol in text:
            node = node[0].setdefault(symbol, [{}, None])
        if not self._is_bpe:
            node[1] = _Arc(ids, -score, [], {})
        elif (stages := self._merge_stages(text))[-1][1] == text:
            node[1] = _Arc(ids, 1.0, stages, {})
        return node

    def _add_fallback(self, symbol: str) -> list:
        ids = (
            [self._byte_ids[byte] for byte in symbol.encode()]
            if self._byte_ids
            else [self._unknown_id]
        )
        return self._add(symbol, tuple(ids), self._fallback_score)

    def _merge_stages(self, text: str) -> list[tuple[float, str, str]]:
        symbols, stages = list(text), []
        while True:
            scores = [
                self._scores.get(left + right, -inf)
                for left, right in zip(symbols, symbols[1:])
            ]
            stages.append(
                (best_score := max(scores, default=-inf), symbols[0], symbols[-1])
            )
            if best_score == -inf:
                return stages
            pos = scores.index(best_score)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]

    def _grammar_allows(self, prev_arc: _Arc | None, arc: _Arc) -> bool:
        allowed = not (
            self._is_bpe
            and prev_arc
            and self._merges_across(prev_arc.stages, arc.stages)
        )
        if self._pairs_left:
            self._pairs_left -= 1
            arc.may_follow[id(prev_arc)] = allowed
        return allowed

    def _merges_across(self, left_stages: list, right_stages: list) -> bool:
        """Return whether BPE would merge across the boundary between two adjacent pieces.

        Their merges are replayed highest score first, with ties going to the leftmost.
        """
        left_index = right_index = 0
        while True:
            (left_score, _, left_last), (right_score, right_first, _) = (
                left_stages[left_index],
                right_stages[right_index],
            )
            boundary_score = self._scores.get(left_last + right_first, -inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return True
            if left_score < right_score:
                right_index += 1
            elif left_score > -inf:
                left_index += 1
            else:
                return False


def _compile_normaliser(
    model: PieceModel,
) -> dict[int, tuple[dict[str, tuple[str, int]], str]]:
    """Map each state to its arcs, `{symbol: (output, next state)}`, and the prefix emitted before any other symbol."""
    dummy_prefix = SPACE_MARK if model.adds_prefix else ""
    prefixes = {_INSIDE: "", _AT_START: dummy_prefix, _AFTER_SPACE: SPACE_MARK}
    if model.squeezes_spaces:
        space_arcs = {
            _INSIDE: ("", _AFTER_SPACE),
            _AT_START: ("", _AT_START),
            _AFTER_SPACE: ("", _AFTER_SPACE),
        }
    else:
        space_arcs = {
            state: (prefix + SPACE_MARK, _INSIDE) for state, prefix in prefixes.items()
        }
    return {
        state: ({" ": space_arcs[state], _START_SYMBOL: ("", _AT_START)}, prefix)
        for state, prefix in prefixes.items()
    }
