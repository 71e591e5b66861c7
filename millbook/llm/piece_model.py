"""Parsing a SentencePiece model file into the arrays used for encoding and decoding."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np

SPACE_MARK = "▁"

# Field numbers and enum values from the model file's protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_BEGIN_ID = 41
_END_ID = 42
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_MARK_SPACES = 5
_BPE_MODEL_TYPE = 2
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6


@dataclass(frozen=True)
class SentencePieceModel:
    """A BPE vocabulary with byte fallback. Lower `ranks` merge first; pieces with equal scores share a rank."""

    pieces: tuple[str, ...]
    kinds: np.ndarray
    ranks: np.ndarray
    dummy_prefix: bool
    begin_id: int
    end_id: int
    unknown_surface: str


def read_sentencepiece_model(path: str) -> SentencePieceModel:
    """Read a `.model` file. Raise ValueError unless it is a plain BPE model with byte fallback."""
    fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
    entries = [
        dict(_iter_protobuf_fields(value))
        for field_number, value in fields
        if field_number == _PIECES
    ]
    trainer, normalizer = (
        dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
        for field_number in (_TRAINER, _NORMALIZER)
    )
    pieces = tuple(entry[_TEXT].decode() for entry in entries)
    kinds = np.array([entry.get(_KIND, NORMAL) for entry in entries], np.int8)
    normal_pieces = {
        piece for piece, kind in zip(pieces, kinds, strict=True) if kind == NORMAL
    }

    unsupported = {
        "a model type other than BPE": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
        "no byte fallback": not trainer.get(_BYTE_FALLBACK),
        "spaces that don't start pieces": trainer.get(_SPACE_AS_SUFFIX)
        or not normalizer.get(_MARK_SPACES, 1),
        "text normalization": normalizer.get(_CHARACTER_MAP)
        or normalizer.get(_SQUEEZE_SPACES, 1),
        "user-defined or unused pieces": not np.isin(
            kinds, (NORMAL, UNKNOWN, CONTROL, BYTE)
        ).all(),
        "pieces with characters that aren't pieces": not normal_pieces.issuperset(
            "".join(normal_pieces)
        ),
    }
    if violations := [feature for feature, present in unsupported.items() if present]:
        raise ValueError(f"Can't use {path}, which has {' and '.join(violations)}")

    scores = np.array(
        [struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries]
    )
    return SentencePieceModel(
        pieces=pieces,
        kinds=kinds,
        ranks=np.unique(-scores, return_inverse=True)[1],
        dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, 1)),
        begin_id=trainer.get(_BEGIN_ID, 1),
        end_id=trainer.get(_END_ID, 2),
        unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
    )


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value |= (message[offset] & 0x7F) << shift
        offset, shift = offset + 1, shift + 7
    return value | message[offset] << shift, offset + 1


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value
