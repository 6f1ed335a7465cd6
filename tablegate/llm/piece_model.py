"""Reading a SentencePiece model file, and rebuilding it from the parts of the ``tokenizers`` library."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

SPACE_MARKER = "▁"


class Algorithm(IntEnum):
    UNIGRAM = 1
    BPE = 2


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


# Protobuf field numbers for ModelProto, SentencePiece, TrainerSpec and NormalizerSpec, respectively.
PIECES, TRAINER, NORMALISER = 1, 2, 3
TEXT, SCORE, KIND = 1, 2, 3
ALGORITHM = 3
MARKER_AS_SUFFIX = 24
BYTE_FALLBACK = 35
UNKNOWN_SURFACE = 44
CHARACTER_MAP = 2
ADD_PREFIX = 3
SQUEEZE_SPACES = 4
MARK_SPACES = 5

# Protobuf wire types.
VARINT, FIXED_64, DELIMITED, FIXED_32 = 0, 1, 2, 5


class Piece(NamedTuple):
    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """Vocabulary and encoding settings from a model file. A piece's id is its index in ``pieces``."""

    pieces: list[Piece]
    algorithm: Algorithm
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    add_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """Parse a model. Raises ``ValueError`` for word or character models and unsupported whitespace handling."""
        fields = list(_read_fields(content))
        trainer, normaliser = (
            dict(_read_fields(dict(fields).get(spec_field, b"")))
            for spec_field in (TRAINER, NORMALISER)
        )
        if trainer.get(MARKER_AS_SUFFIX, 0) or not normaliser.get(MARK_SPACES, 1):
            raise ValueError(
                "Only models that mark a space at the start of a piece are supported."
            )
        return cls(
            pieces=[
                _read_piece(value)
                for field_number, value in fields
                if field_number == PIECES
            ],
            algorithm=Algorithm(trainer.get(ALGORITHM, Algorithm.UNIGRAM)),
            byte_fallback=bool(trainer.get(BYTE_FALLBACK, 0)),
            unknown_surface=trainer.get(UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
            character_map=normaliser.get(CHARACTER_MAP, b""),
            add_prefix=bool(normaliser.get(ADD_PREFIX, 1)),
            squeeze_spaces=bool(normaliser.get(SQUEEZE_SPACES, 1)),
        )

    @property
    def is_wordwise(self) -> bool:
        """Whether a word, including its leading spaces, encodes to the same ids regardless of context."""
        spans_words = any(
            SPACE_MARKER in piece.text.lstrip(SPACE_MARKER) for piece in self.pieces
        )
        needs_preprocessing = (
            self.character_map
            or self.squeeze_spaces
            or self._texts(PieceType.USER_DEFINED)
        )
        return (
            self.add_prefix
            and SPACE_MARKER in self._texts(PieceType.NORMAL)
            and not (spans_words or needs_preprocessing)
        )

    def tokenizer(self) -> Tokenizer:
        """Build an equivalent tokenizer, which treats control strings such as ``<s>`` as plain text."""
        tokenizer = Tokenizer(
            self._unigram() if self.algorithm is Algorithm.UNIGRAM else self._bpe()
        )
        tokenizer.normalizer = self._normaliser()
        tokenizer.decoder = self._decoder()
        if symbols := sorted(
            self._texts(PieceType.USER_DEFINED), key=len, reverse=True
        ):
            # User-defined symbols match as whole tokens, but literal text between them must not match a byte piece.
            patterns = [
                "|".join(map(_escape_regex, symbols)),
                r"\A<(?=0x[0-9A-F]{2}>\z)",
            ]
            splits = [
                pre_tokenizers.Split(Regex(pattern), "isolated") for pattern in patterns
            ]
            tokenizer.pre_tokenizer = pre_tokenizers.Sequence(splits)
        return tokenizer

    def _texts(self, kind: PieceType) -> list[str]:
        return [piece.text for piece in self.pieces if piece.kind is kind]

    def _names(self) -> list[str]:
        """Return the vocabulary. Reserved pieces get a leading space so normalised text, which has none, never matches."""
        reserved = PieceType.UNKNOWN, PieceType.CONTROL, PieceType.UNUSED
        return [
            f" {piece.text}" if piece.kind in reserved else piece.text
            for piece in self.pieces
        ]

    def _unknown_id(self) -> int:
        return [piece.kind for piece in self.pieces].index(PieceType.UNKNOWN)

    def _unigram(self) -> models.Unigram:
        # Penalise byte pieces so that literal text such as "<0x41>" never encodes to the byte piece of that name.
        byte_score = 16 * (min(piece.score for piece in self.pieces) - 10)
        scores = [
            byte_score if piece.kind is PieceType.BYTE else piece.score
            for piece in self.pieces
        ]
        return models.Unigram(
            list(zip(self._names(), scores, strict=True)),
            self._unknown_id(),
            self.byte_fallback,
        )

    def _bpe(self) -> models.BPE:
        # SentencePiece breaks score ties by merging the leftmost pair. Emulate this by preferring a longer left part.
        normal_pieces = set(self._texts(PieceType.NORMAL))
        merges = sorted(
            (-score, -split_idx, text[:split_idx], text[split_idx:])
            for text, score, kind in self.pieces
            for split_idx in range(1, len(text))
            if kind is PieceType.NORMAL
            and text[:split_idx] in normal_pieces
            and text[split_idx:] in normal_pieces
        )
        vocab = self._names()
        return models.BPE(
            {token: token_id for token_id, token in enumerate(vocab)},
            [(left, right) for _, _, left, right in merges],
            unk_token=vocab[self._unknown_id()],
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
            ignore_merges=bool(self._texts(PieceType.USER_DEFINED)),
        )

    def _normaliser(self) -> normalizers.Normalizer:
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeeze_spaces:
            steps.append(normalizers.Replace(Regex(r"\A +| +\z|(?<= ) +"), ""))
        if self.add_prefix:
            steps.append(normalizers.Prepend(SPACE_MARKER))
        return normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE_MARKER)])

    def _decoder(self) -> decoders.Decoder:
        # Reserved pieces are identified by a leading space, so replace them before converting markers to spaces.
        control_pattern = "|".join(
            _escape_regex(f" {text}") for text in self._texts(PieceType.CONTROL)
        )
        steps = [decoders.ByteFallback(), decoders.Fuse()]
        if control_pattern:
            steps.append(decoders.Replace(Regex(control_pattern), ""))
        if self.add_prefix:
            steps.append(decoders.Replace(Regex(rf"\A{SPACE_MARKER}"), ""))
        unknown_decoder = decoders.Replace(
            self._names()[self._unknown_id()], self.unknown_surface
        )
        return decoders.Sequence(
            [*steps, unknown_decoder, decoders.Replace(SPACE_MARKER, " ")]
        )


def _escape_regex(text: str) -> str:
    return "".join(f"\\x{{{ord(character):x}}}" for character in text)


def _read_piece(message: bytes) -> Piece:
    fields = dict(_read_fields(message))
    (score,) = struct.unpack("<f", fields.get(SCORE, bytes(4)))
    return Piece(
        fields[TEXT].decode(), score, PieceType(fields.get(KIND, PieceType.NORMAL))
    )


def _read_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == VARINT:
            value, position = _read_varint(message, position)
            yield field_number, value
            continue
        if wire_type == DELIMITED:
            size, position = _read_varint(message, position)
        elif wire_type in (FIXED_32, FIXED_64):
            size = 4 if wire_type == FIXED_32 else 8
        else:
            raise ValueError("This is no SentencePiece model file.")
        yield field_number, message[position : position + size]
        position += size


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[position : position + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, position + i + 1
    raise ValueError("This is no SentencePiece model file.")
