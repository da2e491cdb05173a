"""Compress token ids with an adaptive context-mixing range coder.

Ids are encoded in blocks. Every block starts from a fresh model and has its own checksum, so it can be
decoded independently. This also allows vectorising across blocks, with one NumPy array lane per block.

A block consists of a header (number of ids, their CRC-32, size of the alphabet section), its distinct ids
(delta-encoded and deflated), and the coder's output in 32-bit words. All numbers are little-endian.
"""

import struct
import zlib
from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np

from ratebook.llm.tasks import counts_to_offsets, run_starts

BLOCK_IDS = 8192

_HEADER_FORMAT = "<III"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_PRECISION_BITS = 24
_PAIR_SLOTS = 4096
_NUM_CONTEXTS = 32
# Number of ids per chunk. The model is updated after each chunk.
_STRETCH = 64
# The encoder has all ids up front, so it models blocks in batches whose tables fit in the CPU cache.
_LANES_PER_BATCH = 64
# Ids below this limit, which covers all common vocabularies, map to symbols by table lookup instead of binary search.
_MAX_LOOKUP_TABLE_IDS = 1 << 20

# Per-step operands are arrays because NumPy takes longer to convert a Python scalar than to apply it to all lanes.
_TRUST_BITS = np.array(2, np.int16)
_TRUST_MASK = np.array(3, np.int16)
_COUNT_BITS = np.array(16, np.int32)
_COUNT_MASK = np.array(0xFFFF, np.int32)
_SLOT_FACTOR, _SLOT_MASK = (np.array(n, np.int32) for n in (2531, _PAIR_SLOTS - 1))
_TARGET_BITS = np.array(_PRECISION_BITS)
_TARGET_MASK = np.array((1 << _PRECISION_BITS) - 1, np.int32)
_WORD_BITS = np.array(32)
_NARROWEST_RANGE = np.array(1 << 31)


class CorruptBlockError(ValueError):
    """Raised when a block does not decode to the ids that were written."""


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """Split unsigned 32-bit ids into blocks of `BLOCK_IDS` and encode each block."""
    blocks = [
        ids[start : start + BLOCK_IDS].astype("<u4", copy=False)
        for start in range(0, len(ids), BLOCK_IDS)
    ]
    if not blocks:
        return []
    symbols = np.zeros((len(blocks), len(blocks[0])), np.uint16)
    headers = []
    sizes = []
    for lane, block in enumerate(blocks):
        alphabet, symbols[lane, : len(block)] = _ids_to_symbols(block)
        packed = _pack_alphabet(alphabet)
        headers.append(
            struct.pack(_HEADER_FORMAT, len(block), zlib.crc32(block), len(packed))
            + packed
        )
        sizes.append(len(alphabet))
    return [
        header + payload
        for header, payload in zip(
            headers, _encode_lanes(*_compute_intervals(symbols, sizes))
        )
    ]


def decode_blocks(blocks: Sequence[bytes]) -> np.ndarray:
    """Decode blocks and concatenate their ids. Raises `CorruptBlockError` on a malformed block or checksum mismatch."""
    if not blocks:
        return np.empty(0, "<u4")
    counts, checksums, alphabets, payloads = zip(*map(_parse_block, blocks))
    symbols = _decode_lanes(
        payloads, max(counts), _AdaptiveModel([len(alphabet) for alphabet in alphabets])
    ).T.copy()
    ids = np.empty(sum(counts), "<u4")
    for lane, block in enumerate(np.split(ids, counts_to_offsets(counts)[1:-1])):
        alphabets[lane].take(symbols[lane, : len(block)], out=block, mode="clip")
        if zlib.crc32(block) != checksums[lane]:
            raise CorruptBlockError(f"block {lane} fails its checksum")
    return ids


def count_ids(blocks: Sequence[bytes]) -> int:
    """Return the total number of ids from the block headers, without decoding the blocks."""
    return sum(int.from_bytes(block[:4], "little") for block in blocks)


class _Prediction(NamedTuple):
    """The order-1 and order-2 predicted symbols, and the interval sizes per order-0 count and per predicted symbol."""

    one: np.ndarray
    two: np.ndarray
    situation: np.ndarray
    slot: np.ndarray
    unit: np.ndarray
    share_one: np.ndarray
    share_two: np.ndarray


class _AdaptiveModel:
    """One adaptive model per lane: a weighted sum of three predictions of the next symbol.

    Order 0 uses the symbol frequencies so far. Orders 1 and 2 predict the symbol that last followed the
    previous one or two symbols. They are weighted by their hit rates in the same mixing context (`situation`):
    the confidence of each prediction, and whether the two agree. Predictions are updated after each chunk.
    Frequencies and weights are rebuilt whenever the history length doubles.

    Symbols are numbered globally so that all lanes can share one array. Array arguments have the lanes on
    their last axis.
    """

    def __init__(self, alphabet_sizes: Sequence[int]):
        self._sizes = np.array(alphabet_sizes)
        self.first_symbols = counts_to_offsets(alphabet_sizes)[:-1].astype(np.int32)
        lanes = np.arange(len(alphabet_sizes), dtype=np.int32)
        self._first_slots = lanes * _PAIR_SLOTS
        self._first_situations = lanes * _NUM_CONTEXTS
        # Each entry is 4 * lane-local symbol + confidence (0 = no prediction yet, 1 = seen once, 2 = seen again).
        self._after_one = np.zeros(self._sizes.sum(), np.int16)
        self._after_two = np.zeros(len(lanes) * _PAIR_SLOTS, np.int16)
        self._counts = np.ones(len(self._after_one), np.int32)
        self._outcomes = np.zeros(4 * _NUM_CONTEXTS * len(lanes), np.int64)
        self._steps = 0
        self._renew()

    def predict(self, second_last: np.ndarray, last: np.ndarray) -> _Prediction:
        """Return the mixture prediction for the next symbol, given the previous two."""
        # A lane's symbol offset only rotates its hash slots, so collisions do not depend on the lane's position.
        slot = self._first_slots + (last * _SLOT_FACTOR + second_last & _SLOT_MASK)
        entry1 = self._after_one.take(last)
        entry2 = self._after_two.take(slot)
        pred1 = self.first_symbols + (entry1 >> _TRUST_BITS)
        pred2 = self.first_symbols + (entry2 >> _TRUST_BITS)
        confidence = (entry1 & _TRUST_MASK) << _TRUST_BITS | entry2 & _TRUST_MASK
        context = self._first_situations + (confidence + confidence + (pred1 == pred2))
        weights = self._weights.take(context, axis=1)
        return _Prediction(
            pred1, pred2, context, slot, weights[0], weights[1], weights[2]
        )

    def interval(
        self, prediction: _Prediction, symbol: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each symbol's interval."""
        pred1, pred2, _, _, unit, weight1, weight2 = prediction
        packed_counts = self._tally.take(symbol)
        start = (
            unit * (packed_counts >> _COUNT_BITS)
            + weight1 * (symbol > pred1)
            + weight2 * (symbol > pred2)
        )
        return start, unit * (packed_counts & _COUNT_MASK) + weight1 * (
            symbol == pred1
        ) + weight2 * (symbol == pred2)

    def symbol_at(self, prediction: _Prediction, target: np.ndarray) -> np.ndarray:
        """Return the symbols whose intervals contain `target`.

        Subtracts the order-1 and order-2 weights, then looks up the remainder in the order-0 table.
        """
        if self._by_rank is None:
            self._by_rank = np.repeat(self._within_lane, self._tally & _COUNT_MASK)
        pred1, pred2, _, _, unit, weight1, weight2 = prediction
        pred1_start = unit * (self._tally.take(pred1) >> _COUNT_BITS) + weight2 * (
            pred1 > pred2
        )
        target = np.maximum(target - weight1, np.minimum(target, pred1_start))
        target = np.maximum(
            target - weight2,
            np.minimum(target, unit * (self._tally.take(pred2) >> _COUNT_BITS)),
        )
        return self.first_symbols + self._by_rank.take(
            np.minimum(self._first_ranks + target // unit, self._last_ranks)
        )

    def learn(
        self,
        history: np.ndarray,
        pred1: np.ndarray,
        pred2: np.ndarray,
        context: np.ndarray,
        slot: np.ndarray,
    ) -> None:
        """Update the model from a chunk and its predictions. `history` is the two preceding symbols, then the chunk."""
        symbols, last = history[2:], history[1:-1]
        hit1, hit2 = symbols == pred1, symbols == pred2
        entries = 4 * (symbols - self.first_symbols).astype(np.int16) + 1
        self._after_one[last.ravel().astype(np.intp)] = (entries + hit1).ravel()
        self._after_two[slot.ravel().astype(np.intp)] = (entries + hit2).ravel()
        self._steps += len(symbols)
        # The last rebuild happens halfway through a block, so later counts would never be read.
        if self._steps <= BLOCK_IDS // 2:
            np.add.at(self._outcomes, (4 * context + hit1 + hit2 + hit2).ravel(), 1)
            np.add.at(self._counts, symbols.ravel(), np.int32(1))
            if self._steps.bit_count() == 1:
                self._renew()

    @cached_property
    def _within_lane(self) -> np.ndarray:
        return (
            np.arange(len(self._counts)) - np.repeat(self.first_symbols, self._sizes)
        ).astype(np.uint16)

    def _renew(self) -> None:
        """Rebuild the frequency table and the mixing weights.

        `_tally` holds a symbol's count in the low 16 bits, and the cumulative count of the smaller symbols
        in its lane in the high bits.
        """
        ranks = np.cumsum(self._counts, dtype=np.int32) - self._counts
        totals = self._sizes + self._steps
        self._tally = (
            ranks - np.repeat(ranks[self.first_symbols], self._sizes)
        ) << 16 | self._counts
        self._first_ranks, self._last_ranks, self._by_rank = (
            counts_to_offsets(totals)[:-1],
            np.cumsum(totals) - 1,
            None,
        )

        neither, only1, only2, both = self._outcomes.reshape(-1, 4).T
        hit_scores = np.array([2 * only1 + both, 2 * only2 + both])
        weights = (
            ((1 << _PRECISION_BITS) - 2 * BLOCK_IDS)
            * hit_scores
            // (2 * (neither + only1 + only2 + both) + 2)
        )
        unit = ((1 << _PRECISION_BITS) - weights.sum(axis=0)) // np.repeat(
            totals, _NUM_CONTEXTS
        )
        self._weights = np.array([unit, *weights], np.int32)


def _ids_to_symbols(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's alphabet (its sorted distinct ids) and the index of each id in that alphabet."""
    sorted_ids = np.sort(block)
    alphabet = sorted_ids[run_starts(sorted_ids)]
    if alphabet[-1] >= _MAX_LOOKUP_TABLE_IDS:
        return alphabet, np.searchsorted(alphabet, block)
    id_to_symbol = np.empty(alphabet[-1] + 1, np.uint16)
    id_to_symbol[alphabet] = np.arange(len(alphabet), dtype=np.uint16)
    return alphabet, id_to_symbol.take(block)


def _compute_intervals(
    symbols: np.ndarray, alphabet_sizes: Sequence[int]
) -> np.ndarray:
    """Return interval starts and sizes, indexed by [step, lane], for symbols indexed by [lane, step]."""
    intervals = np.empty((2, *symbols.T.shape), np.int32)
    for lanes in (
        slice(first, first + _LANES_PER_BATCH)
        for first in range(0, len(symbols), _LANES_PER_BATCH)
    ):
        model = _AdaptiveModel(alphabet_sizes[lanes])
        full_history = (
            np.pad(symbols[lanes], [(0, 0), (2, 0)]).T.copy() + model.first_symbols
        )
        for step in range(0, symbols.shape[1], _STRETCH):
            history = full_history[step : step + _STRETCH + 2]
            prediction = model.predict(history[:-2], history[1:-1])
            starts, sizes = intervals[:, step : step + _STRETCH, lanes]
            starts[:], sizes[:] = model.interval(prediction, history[2:])
            model.learn(history, *prediction[:4])
    return intervals


def _encode_lanes(starts: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """Range-encode all lanes. Each 32-bit output word accumulates up to 63 bits, with carries propagated at the end."""
    num_steps, num_lanes = starts.shape
    words = np.zeros(
        (num_steps * _PRECISION_BITS // 32 + num_steps // 256 + 3) * num_lanes, np.int64
    )
    write_pos = np.arange(num_lanes)
    low = np.zeros(num_lanes, np.int64)
    width = np.full(num_lanes, 1 << 32)
    for start, size in zip(starts, sizes):
        width >>= _TARGET_BITS
        low += width * start
        width *= size
        renorm_lanes = (width < _NARROWEST_RANGE).nonzero()[0]
        words[write_pos[renorm_lanes]] = low[renorm_lanes]
        low[renorm_lanes] = 0
        width[renorm_lanes] <<= _WORD_BITS
        write_pos[renorm_lanes] += num_lanes
    words[write_pos] = low
    lengths = write_pos // num_lanes + 1
    words = words.reshape(-1, num_lanes)[: lengths.max()]
    for row in range(len(words) - 1, 0, -1):
        words[row - 1] += words[row] >> 32
    return [
        payload[:length].tobytes()
        for payload, length in zip(words.astype("<u4").T, lengths)
    ]


def _decode_lanes(
    payloads: Sequence[np.ndarray], num_steps: int, model: _AdaptiveModel
) -> np.ndarray:
    """Range-decode all lanes. A finished or corrupt lane keeps producing garbage, which does not affect other lanes."""
    words = np.concatenate(payloads)
    read_pos = counts_to_offsets([len(payload) for payload in payloads])[:-1]
    offset = words[read_pos].astype(np.int64)
    width = np.full(len(payloads), 1 << 32)
    history = np.tile(model.first_symbols, (_STRETCH + 2, 1))
    preds = np.empty((4, _STRETCH, len(payloads)), np.int32)
    chunks = np.empty((-(-num_steps // _STRETCH), _STRETCH, len(payloads)), np.uint16)
    for chunk in chunks:
        history[:2] = history[-2:]
        for step in range(_STRETCH):
            prediction = model.predict(history[step], history[step + 1])
            preds[0, step], preds[1, step], preds[2, step], preds[3, step] = prediction[
                :4
            ]
            width >>= _TARGET_BITS
            symbol = model.symbol_at(
                prediction, (offset // width).astype(np.int32) & _TARGET_MASK
            )
            history[step + 2] = symbol
            start, size = model.interval(prediction, symbol)
            offset -= width * start
            width *= size
            renorm_lanes = (width < _NARROWEST_RANGE).nonzero()[0]
            read_pos[renorm_lanes] = next_pos = read_pos[renorm_lanes] + 1
            width[renorm_lanes] <<= _WORD_BITS
            offset[renorm_lanes] = offset[renorm_lanes] << _WORD_BITS | words.take(
                next_pos, mode="clip"
            )
        model.learn(history, *preds)
        chunk[:] = history[2:] - model.first_symbols
    return chunks.reshape(-1, len(payloads))


def _pack_alphabet(alphabet: np.ndarray) -> bytes:
    deltas = np.diff(alphabet, prepend=np.uint32(0)).astype("<u4")
    compressor = zlib.compressobj(strategy=zlib.Z_RLE)
    return (
        compressor.compress(deltas.view(np.uint8).reshape(-1, 4).T.tobytes())
        + compressor.flush()
    )


def _parse_block(block: bytes) -> tuple[int, int, np.ndarray, np.ndarray]:
    try:
        count, checksum, packed_size = struct.unpack_from(_HEADER_FORMAT, block)
        byte_planes = np.frombuffer(
            zlib.decompress(block[_HEADER_BYTES:][:packed_size]), np.uint8
        ).reshape(4, -1)
        payload = np.frombuffer(block, "<u4", offset=_HEADER_BYTES + packed_size)
    except (struct.error, zlib.error, ValueError) as error:
        raise CorruptBlockError(f"unreadable block: {error}") from error
    if not (0 < byte_planes.shape[1] <= count <= BLOCK_IDS and len(payload)):
        raise CorruptBlockError("impossible block sizes")
    return (
        count,
        checksum,
        np.cumsum(byte_planes.T.copy().view("<u4"), dtype="<u4"),
        payload,
    )
