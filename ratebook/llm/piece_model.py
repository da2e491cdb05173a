"""Parser for SentencePiece model files."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

# Field numbers from the public SentencePiece protobuf schema.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX, _UNKNOWN_SURFACE = 3, 24, 44
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
_UNIGRAM, _BPE = 1, 2

SPACE_MARK = "▁"


class PieceType(IntEnum):
    """The type of a vocabulary piece."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary entry. Its token id is its index in the vocabulary."""

    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary and its normaliser settings."""

    pieces: list[Piece]
    is_bpe: bool
    character_map: bytes
    adds_prefix: bool
    squeezes_spaces: bool
    unknown_id: int
    unknown_surface: bytes

    @classmethod
    def parse(cls, data: bytes) -> "PieceModel":
        """Parse a unigram or BPE model. Raise `ValueError` if it uses features the transducer does not support."""
        pieces = []
        specs = {_TRAINER: {}, _NORMALISER: {}}
        for field_number, message in _iter_protobuf_fields(data):
            if field_number == _PIECES:
                fields = dict(_iter_protobuf_fields(message))
                (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
                pieces.append(
                    Piece(
                        fields[_TEXT].decode(),
                        score,
                        PieceType(fields.get(_KIND, PieceType.NORMAL)),
                    )
                )
            elif field_number in specs:
                specs[field_number].update(_iter_protobuf_fields(message))
        trainer_spec = specs[_TRAINER]
        normaliser_spec = specs[_NORMALISER]
        unsupported = {
            "a word or character model": trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
            not in (_UNIGRAM, _BPE),
            "spaces as suffixes": trainer_spec.get(_SPACE_AS_SUFFIX),
            "unescaped spaces": not normaliser_spec.get(_ESCAPE_SPACES, True),
            "user-defined or unused pieces": any(
                piece.kind in (PieceType.USER_DEFINED, PieceType.UNUSED)
                for piece in pieces
            ),
        }
        if unsupported_in_use := [
            feature for feature, is_used in unsupported.items() if is_used
        ]:
            raise ValueError(
                f"unsupported SentencePiece model: {', '.join(unsupported_in_use)}"
            )
        return cls(
            pieces,
            is_bpe=trainer_spec.get(_MODEL_TYPE) == _BPE,
            character_map=normaliser_spec.get(_CHARACTER_MAP, b""),
            adds_prefix=bool(normaliser_spec.get(_DUMMY_PREFIX, True)),
            squeezes_spaces=bool(normaliser_spec.get(_SQUEEZE_SPACES, True)),
            unknown_id=[piece.kind for piece in pieces].index(PieceType.UNKNOWN),
            unknown_surface=trainer_spec.get(_UNKNOWN_SURFACE, " ⁇ ".encode()),
        )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value, shift, has_more = 0, 0, True
        while has_more:
            has_more, bits = divmod(message[pos], 128)
            value, shift, pos = value | bits << shift, shift + 7, pos + 1
        return value

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            yield field_number, message[pos : pos + size]
            pos += size
