"""Parser for SentencePiece model files."""

from __future__ import annotations

import struct
from collections import defaultdict
from dataclasses import dataclass

# Piece type and model type enum values from the SentencePiece file format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
SPACE_SYMBOL = "▁"


@dataclass(frozen=True)
class SentencePieceModel:
    """A vocabulary and its normalizer settings. Pieces use a plain space, not ``SPACE_SYMBOL``."""

    pieces: list[str]
    scores: list[float]
    types: list[int]
    is_bpe: bool
    adds_prefix: bool = True
    trims_spaces: bool = False
    character_map: bytes = b""

    @classmethod
    def parse(cls, content: bytes) -> SentencePieceModel:
        """Parse a unigram or BPE model. Raise ``ValueError`` if its encoding cannot be reproduced."""
        model_proto = _parse_protobuf_message(content)
        piece_protos = [_parse_protobuf_message(piece) for piece in model_proto[1]]
        trainer_spec, normalizer_spec, denormalizer_spec = (
            _parse_protobuf_message(b"".join(model_proto[field_number]))
            for field_number in (2, 3, 5)
        )
        piece_types = [_last_or_default(piece[3], NORMAL) for piece in piece_protos]
        model_type = _last_or_default(trainer_spec[3], UNIGRAM)
        unsupported_features = {
            "no unknown piece": UNKNOWN not in piece_types,
            "a type other than unigram or BPE": model_type not in (UNIGRAM, BPE),
            "merges into unused pieces": model_type == BPE and UNUSED in piece_types,
            "rules that rewrite decoded text": _last_or_default(
                denormalizer_spec[2], b""
            ),
            "unescaped or trailing spaces": not _last_or_default(normalizer_spec[5], 1)
            or _last_or_default(trainer_spec[24], 0),
        }
        if errors := [
            feature
            for feature, is_present in unsupported_features.items()
            if is_present
        ]:
            raise ValueError(
                f"cannot use a SentencePiece model with {' and '.join(errors)}"
            )
        return cls(
            pieces=[
                piece[1][-1].decode().replace(SPACE_SYMBOL, " ")
                for piece in piece_protos
            ],
            scores=[
                struct.unpack("<f", _last_or_default(piece[2], bytes(4)))[0]
                for piece in piece_protos
            ],
            types=piece_types,
            is_bpe=model_type == BPE,
            adds_prefix=bool(_last_or_default(normalizer_spec[3], 1)),
            trims_spaces=bool(_last_or_default(normalizer_spec[4], 1)),
            character_map=_last_or_default(normalizer_spec[2], b""),
        )

    def ids(self, piece_type: int) -> dict[str, int]:
        """Return a mapping from piece to id for all pieces of the given type."""
        return {
            self.pieces[piece_id]: piece_id
            for piece_id, t in enumerate(self.types)
            if t == piece_type
        }


def _last_or_default(values: list, default):
    return values[-1] if values else default


def _parse_protobuf_message(content: bytes) -> dict[int, list]:
    """Parse a protobuf message into values by field number: ints for varints, otherwise bytes."""
    fields, offset = defaultdict(list), 0
    while offset < len(content):
        tag, offset = _read_varint(content, offset)
        field_number, wire_type = divmod(tag, 8)
        fixed_size = {1: 8, 5: 4}.get(wire_type)
        value, offset = (
            (fixed_size, offset) if fixed_size else _read_varint(content, offset)
        )
        if wire_type:
            value, offset = content[offset : offset + value], offset + value
        fields[field_number].append(value)
    return fields


def _read_varint(content: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while content[offset] > 127:
        value = value | (content[offset] & 127) << shift
        shift = shift + 7
        offset = offset + 1
    return value | content[offset] << shift, offset + 1
