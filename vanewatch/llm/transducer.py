"""A SentencePiece model as a weighted finite-state transducer over the tropical semiring.

A text's token ids are the shortest path through `text ∘ N ∘ L ∘ G`:

- N is the model's normaliser.
- L is the closure of the lexicon: a trie that reads a piece's bytes and outputs its id, with byte-fallback arcs for
  out-of-vocabulary characters. In a unigram model, an arc's weight is the negated score of its piece.
- G, for BPE models, weights each pair of adjacent pieces: 0 if BPE on their combined text yields exactly that pair, and
  infinity otherwise. A sequence is the BPE encoding if and only if all its pairs are (Berglund and van der Merwe,
  2023), so the only finite path has the ids that rank-based merging produces. Scores on L alone would not find it.

The search is vectorized across all texts in a batch.
"""

import math
from array import array
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa

from vanewatch.llm.piece_model import PieceType, Piece, PieceModel
from vanewatch.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from vanewatch.llm.words import WordCache, Words

# Unigram score penalty for an unknown character, relative to the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0

# Number of slots (a prime) in the direct-mapped cache of G's arc weights. A collision evicts the existing entry.
_ARC_CACHE_SIZE = 2_097_143

_LONG_SEGMENT_LENGTH = 128
_CHARS_PER_BATCH = 8_192


class Transducer:
    """A SentencePiece model compiled for batch encoding and decoding."""

    def __init__(self, model: PieceModel):
        self._normaliser = model.normaliser
        self._lexicon = _Lexicon(model.pieces)
        self._grammar = _MergeGrammar(model.pieces) if model.is_bpe else None
        self._weights = (
            np.ones(len(model.pieces))
            if model.is_bpe
            else _unigram_weights(model.pieces)
        )
        self._surfaces = Ragged.from_lists(
            [piece.surface for piece in model.pieces], np.uint8
        )
        self._opens_word = np.array(
            [
                piece.kind == PieceType.NORMAL and piece.text[0] == " "
                for piece in model.pieces
            ]
        )
        self._paths = WordCache(self._shortest_paths)

    @property
    def vocabulary_size(self) -> int:
        return len(self._surfaces)

    def encode(self, texts: pa.StringArray) -> Ragged:
        """Encode texts as token ids.

        Every path crosses the boundaries that no piece can span, so the segments between them are solved independently.
        """
        text = Ragged.from_bytes(self._normaliser(texts))
        is_boundary = np.ones(len(text.values) + 1, bool)
        is_boundary[1:-1] = self._lexicon.never_joins(text.values[:-1], text.values[1:])
        is_boundary[text.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        strings = Ragged(text.values, boundaries).to_bytes().view(pa.string())
        segments = Words.of(strings, np.searchsorted(boundaries, text.offsets))
        return segments.expand(self._paths(segments.distinct))

    def decode(self, ids: Ragged) -> pa.BinaryArray:
        """Decode token ids to bytes and strip the leading space added by the normaliser."""
        ids = ids.where(self._surfaces.lengths[ids.values] > 0)
        text = self._surfaces.take(ids.values).joined(ids.offsets)
        keep_mask = np.ones(len(text.values), bool)
        non_empty_rows = np.flatnonzero(ids.lengths)
        if self._normaliser.add_prefix or self._normaliser.squeeze_spaces:
            keep_mask[text.offsets[non_empty_rows]] = ~self._opens_word[
                ids.values[ids.offsets[non_empty_rows]]
            ]
        return text.where(keep_mask).to_bytes()

    def _shortest_paths(self, segments: pa.StringArray) -> Ragged:
        text = Ragged.from_bytes(segments)
        short_rows = np.flatnonzero(text.lengths <= _LONG_SEGMENT_LENGTH)
        long_rows = np.flatnonzero(text.lengths > _LONG_SEGMENT_LENGTH)
        paths = [
            self._paths_in_step(text.take(short_rows)),
            Ragged.from_lists([self._long_path(text[row]) for row in long_rows]),
        ]
        return Ragged.stacked(paths).take(
            np.argsort(np.concatenate([short_rows, long_rows]))
        )

    def _paths_in_step(self, text: Ragged) -> Ragged:
        """Find the shortest paths of all segments at once by relaxing the composed arcs in topological order.

        A state is a byte position in a segment. Under G each prefix has a single finite path, so the best arc into a
        position also determines the state of G there.
        """
        starts, ends, piece_ids = self._lexicon.arcs(text)
        segment_ids = text.row_numbers()[starts]
        arc_sources = starts + segment_ids
        arc_targets = ends + segment_ids
        depth = ends - text.offsets[segment_ids]
        state_offsets = lengths_to_offsets(text.lengths + 1)
        distance = np.full(state_offsets[-1], np.inf)
        best_arc = np.full(state_offsets[-1], -1)
        distance[state_offsets[:-1]], output_ids = 0, np.append(piece_ids, -1)

        by_depth = np.argsort(
            depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable"
        )
        for arcs in Ragged(by_depth, lengths_to_offsets(np.bincount(depth))):
            sources = arc_sources[arcs]
            targets = arc_targets[arcs]
            path_cost = distance[sources] + self._weights[piece_ids[arcs]]
            if self._grammar:
                path_cost += self._grammar.weights(
                    output_ids[best_arc[sources]], piece_ids[arcs]
                )
            np.minimum.at(distance, targets, path_cost)
            is_best = path_cost == distance[targets]
            best_arc[targets[is_best]] = arcs[is_best]

        on_path = np.zeros(state_offsets[-1], bool)
        state = state_offsets[1:] - 1
        while len(state := state[best_arc[state] >= 0]):
            on_path[state] = True
            state = arc_sources[best_arc[state]]
        return Ragged(output_ids[best_arc].astype(np.int32), state_offsets).where(
            on_path
        )

    def _long_path(self, segment: np.ndarray) -> list[int]:
        """Run the same search on one long segment, which vectorizes poorly and has too many arcs to hold in memory."""
        distance = array("d", [math.inf]) * (len(segment) + 1)
        output_ids = array("i", [-1]) * (len(segment) + 1)
        distance[0], pair_weight = 0, (
            self._grammar.weight if self._grammar else lambda *_: 0
        )
        for starts, ends, piece_ids in self._lexicon.arcs_in_order(segment):
            columns = (
                column.tolist()
                for column in (starts, ends, piece_ids, self._weights[piece_ids])
            )
            for start, end, piece_id, weight in zip(*columns, strict=True):
                if (path_cost := distance[start] + weight) < distance[
                    end
                ] and not pair_weight(output_ids[start], piece_id):
                    distance[end], output_ids[end] = path_cost, piece_id

        path, position = [], len(segment)
        while position:
            path.append(output_ids[position])
            position -= len(self._surfaces[output_ids[position]])
        return path[::-1]


class _Lexicon:
    """The lexicon L: a trie of all pieces, rooted at state 0."""

    def __init__(self, pieces: list[Piece]):
        transitions, outputs = {}, {}
        self._byte_ids = np.zeros(256, np.int64)
        self._longest = max(len(piece.surface) for piece in pieces)
        self._apart = np.tile(~_is_continuation_byte(np.arange(256)), 256)
        for piece_id, piece in enumerate(pieces):
            if piece.kind == PieceType.BYTE:
                self._byte_ids[piece.surface[0]] = piece_id
            elif piece.kind == PieceType.NORMAL:
                state = 0
                for byte in piece.surface:
                    state = transitions.setdefault(
                        state << 8 | byte, len(transitions) + 1
                    )
                outputs[state] = piece_id
                self._apart[
                    [left << 8 | right for left, right in pairwise(piece.surface)]
                ] = False
        # Each state has a row of targets indexed by byte, up to its highest input byte. Target 0 means no transition.
        (states, symbols), self._row_sizes = np.divmod([*transitions], 256), np.zeros(
            len(transitions) + 1, np.int32
        )
        np.maximum.at(self._row_sizes, states, symbols + 1)
        self._rows = lengths_to_offsets(self._row_sizes + 1)
        self._targets = np.zeros(self._rows[-1], np.min_scalar_type(len(transitions)))
        self._targets[self._rows[states] + symbols] = [*transitions.values()]
        self._outputs = np.full(len(transitions) + 1, -1)
        self._outputs[list(outputs)] = list(outputs.values())

    def never_joins(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether two adjacent bytes belong to different characters and never occur in sequence in a piece."""
        return self._apart.take(left.astype(np.uint16) << 8 | right)

    def arcs(self, text: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compose the lexicon with the texts and return the start offset, end offset and piece id of every match."""
        char_starts = np.flatnonzero(~_is_continuation_byte(text.values))
        char_widths = np.zeros(len(text.values), np.int64)
        char_widths[char_starts] = np.diff(char_starts, append=len(char_widths))
        row_ends = np.repeat(text.offsets[1:], text.lengths)
        is_piece = np.zeros(len(char_widths), bool)

        arcs = []
        start = char_starts
        state = np.zeros(len(char_starts), np.int64)
        length = 0
        while len(start):
            state = self._targets[
                self._rows[state]
                + np.minimum(text.values[start + length], self._row_sizes[state])
            ]
            matched = np.flatnonzero(state)
            start = start[matched]
            state = state[matched].astype(np.intp)
            length = length + 1
            is_final = self._outputs[state] >= 0
            match_starts = start[is_final]
            arcs.append(
                (match_starts, match_starts + length, self._outputs[state[is_final]])
            )
            is_piece[match_starts[char_widths[match_starts] == length]] = True
            is_active = start + length < row_ends[start]
            start, state = start[is_active], state[is_active]

        unknown_starts = char_starts[~is_piece[char_starts]]
        fallback_offsets = concat_ranges(unknown_starts, char_widths[unknown_starts])
        arcs.append(
            (
                fallback_offsets,
                fallback_offsets + 1,
                self._byte_ids[text.values[fallback_offsets]],
            )
        )
        return tuple(map(np.concatenate, zip(*arcs, strict=True)))

    def arcs_in_order(
        self, text: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the `arcs` of one text sorted by start offset, one chunk of characters at a time."""
        for chunk_start, chunk_end in pairwise(
            [
                *np.flatnonzero(~_is_continuation_byte(text))[::_CHARS_PER_BATCH],
                len(text),
            ]
        ):
            chunk = text[chunk_start : chunk_end + self._longest]
            starts, ends, piece_ids = self.arcs(
                Ragged(chunk, np.array([0, len(chunk)]))
            )
            order = np.argsort(starts)[
                : np.count_nonzero(starts < chunk_end - chunk_start)
            ]
            yield chunk_start + starts[order], chunk_start + ends[order], piece_ids[
                order
            ]


class _MergeGrammar:
    """The grammar G: one state per piece and one arc per pair. Arcs are too many to precompute, so are built lazily."""

    def __init__(self, pieces: list[Piece]):
        self._pieces = pieces
        self._scores = {
            piece.text: piece.score
            for piece in pieces
            if piece.kind == PieceType.NORMAL
        }
        if not self._scores.keys() >= set("".join(self._scores)):
            raise ValueError(
                "every character within a BPE piece must be a piece itself"
            )
        self._merges, self.weight = cache(self._merges), lru_cache(maxsize=1 << 16)(
            self._weight
        )
        self._known_pairs = np.full(_ARC_CACHE_SIZE, -1)
        self._known_weights = np.zeros(_ARC_CACHE_SIZE, np.float32)

    def weights(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return the arc weight of each pair of adjacent pieces. The left id is -1 at the start of a text."""
        pair_keys = (left_ids + 1) * len(self._pieces) + right_ids
        slots = pair_keys % _ARC_CACHE_SIZE
        weights = self._known_weights[slots]
        is_cache_miss = self._known_pairs[slots] != pair_keys
        if is_cache_miss.any():
            new_keys, inverse = np.unique(pair_keys[is_cache_miss], return_inverse=True)
            new_left_ids, new_right_ids = np.divmod(
                new_keys - len(self._pieces), len(self._pieces)
            )
            weights[is_cache_miss] = np.fromiter(
                map(self._weight, new_left_ids.tolist(), new_right_ids.tolist()),
                np.float32,
            )[inverse]
            (
                self._known_pairs[slots[is_cache_miss]],
                self._known_weights[slots[is_cache_miss]],
            ) = (pair_keys[is_cache_miss], weights[is_cache_miss])
        return weights

    def _weight(self, left_id: int, right_id: int) -> float:
        if self._pieces[right_id].kind == PieceType.BYTE:
            return 0.0
        if self._merges(right_id)[-1][0] != self._pieces[right_id].text:
            return math.inf
        no_left_context = left_id < 0 or self._pieces[left_id].kind == PieceType.BYTE
        return (
            0.0 if no_left_context or self._stay_apart(left_id, right_id) else math.inf
        )

    def _stay_apart(self, left_id: int, right_id: int) -> bool:
        """Return whether BPE keeps two adjacent pieces separate.

        Replays both pieces' merges, highest score first and leftmost on ties, stopping if a cross-boundary merge wins.
        """
        left_stages = iter(self._merges(left_id))
        right_stages = iter(self._merges(right_id))
        (_, left_edge, left_score), (right_edge, _, right_score) = next(
            left_stages
        ), next(right_stages)
        while (
            not left_score
            < self._scores.get(left_edge + right_edge, -math.inf)
            >= right_score
        ):
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                _, left_edge, left_score = next(left_stages)
            else:
                right_edge, _, right_score = next(right_stages)
        return False

    def _merges(self, piece_id: int) -> list[tuple[str, str, float]]:
        """Run BPE on a piece's characters and return (first symbol, last symbol, next merge score) for each stage."""
        symbols = list(self._pieces[piece_id].text)
        stages = []
        while True:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            stages.append(
                (symbols[0], symbols[-1], best_score := max(scores, default=-math.inf))
            )
            if best_score == -math.inf:
                return stages
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]


def _unigram_weights(pieces: list[Piece]) -> np.ndarray:
    """Return each piece's arc weight. A byte-fallback character is penalized once, on its first byte."""
    unknown_weight = _UNKNOWN_PENALTY - min(
        piece.score for piece in pieces if piece.kind == PieceType.NORMAL
    )
    weights = np.array([-piece.score for piece in pieces])
    for piece_id, piece in enumerate(pieces):
        if piece.kind == PieceType.BYTE:
            weights[piece_id] = (
                0 if _is_continuation_byte(piece.surface[0]) else unknown_weight
            )
    return weights


def _is_continuation_byte(byte: int | np.ndarray) -> bool | np.ndarray:
    return byte & 0xC0 == 0x80
