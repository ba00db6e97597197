"""SentencePiece model file parser and text normalisation transducer."""

import struct
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vanewatch.llm.ragged import Ragged, lengths_to_offsets

# SentencePiece's whitespace marker. This module replaces it with a plain space in both pieces and input texts.
_SPACE_SYMBOL = "▁"

# Field numbers and enum values from the SentencePiece model protobuf.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_RULES = 2
_ADD_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_UNIGRAM, _BPE = 1, 2


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclass(frozen=True, slots=True)
class Piece:
    text: str
    score: float
    kind: PieceType

    @property
    def surface(self) -> bytes:
        """The bytes this piece decodes to."""
        if self.kind == PieceType.BYTE:
            return bytes([int(self.text[1:-1], 16)])
        return (
            {PieceType.UNKNOWN: " ⁇ ", PieceType.CONTROL: ""}
            .get(self.kind, self.text)
            .encode()
        )


@dataclass(frozen=True)
class Normaliser:
    """A deterministic transducer that applies leftmost-longest rewrite rules, then normalises whitespace.

    Each input has exactly one path, so composing a text with the transducer is equivalent to running it. `rules` holds
    the model's rewrite rules as a serialised double-array trie, followed by their replacement strings.
    """

    rules: bytes
    add_prefix: bool
    squeeze_spaces: bool

    def __call__(self, texts: pa.StringArray) -> pa.StringArray:
        prefixes = pc.if_else(pc.equal(texts, ""), "", " " if self.add_prefix else "")
        if self.rules:
            texts = self._rewritten(Ragged.from_bytes(texts))
        if self.squeeze_spaces:
            texts = pc.replace_substring_regex(pc.ascii_ltrim(texts, " "), "  +", " ")
        texts = pc.binary_join_element_wise(
            prefixes, pc.replace_substring(texts, _SPACE_SYMBOL, " "), ""
        )
        return pc.ascii_rtrim(texts, " ") if self.squeeze_spaces else texts

    def _rewritten(self, texts: Ragged) -> pa.StringArray:
        (trie_bytes,) = struct.unpack_from("<I", self.rules)
        trie = np.frombuffer(self.rules, "<u4", trie_bytes // 4, 4)
        replacements = self.rules[4 + trie_bytes :]
        ends, output_offsets = _match_longest_rules(trie.astype(np.int64), texts)
        source = texts.values.tobytes()
        row_indices = texts.row_numbers()
        lengths = texts.lengths
        chunks, cursor = [], 0
        for start in np.flatnonzero(ends).tolist():
            if start >= cursor:
                replacement = replacements[
                    output_offsets[start] : replacements.index(0, output_offsets[start])
                ]
                chunks += [source[cursor:start], replacement]
                cursor = ends[start]
                lengths[row_indices[start]] += len(replacement) - (cursor - start)
        rewritten = np.frombuffer(b"".join([*chunks, source[cursor:]]), np.uint8)
        return (
            Ragged(rewritten, lengths_to_offsets(lengths)).to_bytes().cast(pa.string())
        )


@dataclass(frozen=True)
class PieceModel:
    pieces: list[Piece]
    is_bpe: bool
    normaliser: Normaliser

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a serialised model, raising `ValueError` if the transducer cannot reproduce its encoding."""
        model = _parse_protobuf_fields(content)
        trainer, normaliser = (
            _parse_singular_fields(b"".join(model[field]))
            for field in (_TRAINER, _NORMALISER)
        )
        pieces = [
            Piece(
                piece[_PIECE_TEXT].decode().replace(_SPACE_SYMBOL, " "),
                *struct.unpack("<f", piece.get(_PIECE_SCORE, bytes(4))),
                PieceType(piece.get(_PIECE_KIND, PieceType.NORMAL)),
            )
            for piece in map(_parse_singular_fields, model[_PIECES])
        ]
        if trainer.get(_MODEL_TYPE, _UNIGRAM) not in (
            _UNIGRAM,
            _BPE,
        ) or not trainer.get(_BYTE_FALLBACK):
            raise ValueError(
                "only unigram and BPE models with byte fallback are supported"
            )
        if trainer.get(_SPACE_AS_SUFFIX) or not normaliser.get(_ESCAPE_SPACES, True):
            raise ValueError(
                "only models that mark a space at the start of a piece are supported"
            )
        if any(
            piece.kind in (PieceType.USER_DEFINED, PieceType.UNUSED) for piece in pieces
        ):
            raise ValueError("user-defined and unused pieces are not supported")
        options = (
            bool(normaliser.get(option, True))
            for option in (_ADD_PREFIX, _SQUEEZE_SPACES)
        )
        return cls(
            pieces,
            trainer.get(_MODEL_TYPE) == _BPE,
            Normaliser(normaliser.get(_RULES, b""), *options),
        )


def _match_longest_rules(
    trie: np.ndarray, texts: Ragged
) -> tuple[np.ndarray, np.ndarray]:
    """For each start byte, return the end offset of the longest rule match (0 if none) and its replacement offset."""
    # Each trie unit packs its label in the low byte, an end-of-rule flag in bit 8, and the offset to its children.
    child_offsets = (trie >> 10) << ((trie & 0x200) >> 6)
    ends, output_offsets = np.zeros((2, len(texts.values)), np.int64)
    start = np.arange(len(ends))
    row_ends = np.repeat(texts.offsets[1:], texts.lengths)
    state = np.full(len(ends), child_offsets[0])
    length = 0
    while len(start):
        symbol = texts.values[start + length]
        state, length = state ^ symbol, length + 1
        matched = trie[state] & 0x800000FF == symbol
        is_rule = matched & (trie[state] & 0x100 > 0)
        state ^= child_offsets[state]
        ends[start[is_rule]], output_offsets[start[is_rule]] = (
            start[is_rule] + length,
            trie[state[is_rule]] & 0x7FFFFFFF,
        )
        active = matched & (start + length < row_ends[start])
        start, state = start[active], state[active]
    return ends, output_offsets


def _parse_singular_fields(message: bytes) -> dict[int, int | bytes]:
    return {
        field_number: values[-1]
        for field_number, values in _parse_protobuf_fields(message).items()
    }


def _parse_protobuf_fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into lists of values by field number: ints for varints, bytes for other wire types."""
    fields, pos = defaultdict(list), 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, pos)
            )
            value, pos = message[pos : pos + size], pos + size
        fields[field_number].append(value)
    return fields


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
