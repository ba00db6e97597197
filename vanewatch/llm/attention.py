"""A single-block causal self-attention language model in numpy, small enough to score a whole corpus on CPUs.

The block is multi-query attention with a learned relative position bias, followed by a feed-forward layer, both with
residual connections. The output is a two-level hierarchical softmax (Goodman, ICASSP 2001) that predicts a frequency
class and then a symbol within it. It is exactly normalised and needs about 100 logits per token, not one per symbol.
"""

import math
from dataclasses import dataclass
from itertools import pairwise
from types import SimpleNamespace

import numpy as np

from vanewatch.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

Weights = dict[str, np.ndarray]

# Logits are scaled to base 2 because exp2 is cheaper than exp.
_LOG2_E = math.log2(math.e)
_MAX_LOGIT = np.float32(30 * _LOG2_E)
_WINDOWS_IN_CACHE = 20
_ROWS_IN_CACHE = 480
_LOGITS_IN_CACHE = 30_000


@dataclass(frozen=True)
class Architecture:
    """Model hyperparameters. Each window scores `stride` tokens and uses the preceding `overlap` as context only.

    The `symbols` most frequent subwords have their own parameters; all others share one out-of-vocabulary symbol.
    """

    width: int = 32
    heads: int = 2
    head_width: int = 16
    inner_width: int = 64
    stride: int = 24
    overlap: int = 8
    symbols: int = 4_096
    classes: int = 48


@dataclass(frozen=True)
class Windows:
    """A batch of windows, each a row of `overlap + stride + 1` symbols.

    The last `stride` symbols are the targets. The first `scored` of those are scored and the rest are padding.
    """

    symbols: np.ndarray
    scored: np.ndarray
    text: np.ndarray

    def __len__(self) -> int:
        return len(self.scored)

    def __getitem__(self, rows: slice | np.ndarray) -> "Windows":
        return Windows(self.symbols[rows], self.scored[rows], self.text[rows])


class Network:
    """The model definition, without weights. `frequencies` holds the symbol frequencies in descending order."""

    def __init__(self, frequencies: np.ndarray, config: Architecture):
        self.shape = config
        self._frequencies = frequencies
        # Binning by equal square-root frequency mass keeps the expected class size small.
        mass = np.sqrt(frequencies)
        self._class_of = np.unique(
            (np.cumsum(mass) - mass) * config.classes // mass.sum(), return_inverse=True
        )[1]
        self._class_starts = lengths_to_offsets(np.bincount(self._class_of))

        # One row per (query position, head) and one column per key position.
        seq_len = config.overlap + config.stride
        distance = np.repeat(np.arange(config.overlap, seq_len), config.heads)[
            :, None
        ] - np.arange(seq_len)
        self._causal = (distance >= 0).astype(np.float32)
        self._bias_index = np.tile(np.arange(config.heads), config.stride)[
            :, None
        ] * seq_len + np.maximum(distance, 0)

    def windows(self, texts: Ragged, boundary: int) -> Windows:
        """Split texts into overlapping windows that score each symbol once. Texts are padded with `boundary`."""
        stride = self.shape.stride
        prefix_len = self.shape.overlap + 1
        counts = -(-texts.lengths // stride)
        starts = lengths_to_offsets(prefix_len + counts * stride)
        padded = np.full(starts[-1] + prefix_len + stride, boundary, np.int32)
        padded[concat_ranges(starts[:-1] + prefix_len, texts.lengths)] = texts.values
        text_ids = np.repeat(np.arange(len(texts)), counts)
        offsets = concat_ranges(np.zeros_like(counts), counts) * stride
        symbols = np.lib.stride_tricks.sliding_window_view(padded, prefix_len + stride)[
            starts[text_ids] + offsets
        ]
        return Windows(
            symbols, np.minimum(texts.lengths[text_ids] - offsets, stride), text_ids
        )

    def initial_weights(self) -> Weights:
        """Return weights that predict the unigram distribution. Each successive head initially attends further back."""
        config, rng = self.shape, np.random.default_rng(0)
        class_frequencies = np.bincount(self._class_of, self._frequencies)
        slopes = 0.5 / 16.0 ** np.arange(config.heads)

        def init_matrix(fan_in: int, fan_out: int) -> np.ndarray:
            return rng.normal(0, 0.5 / fan_in**0.5, (fan_in, fan_out))

        weights = {
            "embedding": rng.normal(0, 0.3, (len(self._frequencies), config.width)),
            "query": init_matrix(config.width, config.heads * config.head_width),
            "key": init_matrix(config.width, config.head_width),
            "value": init_matrix(config.width, config.head_width),
            "distance": -np.outer(
                slopes, np.arange(config.overlap + config.stride)
            ).ravel(),
            "mix": init_matrix(config.heads * config.head_width, config.width),
            "expand": init_matrix(config.width, config.inner_width),
            "contract": init_matrix(config.inner_width, config.width),
            "class": np.zeros((len(class_frequencies), config.width)),
            "class_bias": np.log(class_frequencies),
            "member": np.zeros((len(self._frequencies), config.width)),
            "member_bias": np.log(self._frequencies),
        }
        return {name: values.astype(np.float32) for name, values in weights.items()}

    def log_probabilities(self, weights: Weights, windows: Windows) -> np.ndarray:
        """Return the total natural log probability of each window's scored symbols."""
        # The block is fastest on chunks that fit the CPU cache; the output layer is fastest with many tokens per class.
        tables = self._tables(weights)
        stride = self.shape.stride
        rows, targets = self._targets(windows)
        hidden = np.empty(
            (len(windows) * stride, self.shape.width), weights["embedding"].dtype
        )
        for start in range(0, len(windows), _WINDOWS_IN_CACHE):
            output = hidden[start * stride : (start + _WINDOWS_IN_CACHE) * stride]
            self._encode(
                weights,
                tables,
                windows.symbols[start : start + _WINDOWS_IN_CACHE],
                output,
            )
        log_probs = self._predict(weights, hidden.take(rows, axis=0), targets)
        return np.bincount(rows // self.shape.stride, log_probs, len(windows))

    def gradients(self, weights: Weights, windows: Windows) -> Weights:
        """Return the gradients of the negative log-likelihood, summed over all scored symbols."""
        # A batch uses only a small part of the vocabulary, so restrict the embedding table to those symbols.
        is_present = np.bincount(windows.symbols.ravel()) > 0
        batch_vocab = np.flatnonzero(is_present)
        symbols = (np.cumsum(is_present) - 1).take(windows.symbols)
        block_weights = weights | {
            "embedding": weights["embedding"].take(batch_vocab, axis=0)
        }
        saved = self._encode(block_weights, self._tables(block_weights), symbols)

        rows, targets = self._targets(windows)
        hidden = saved.output.take(rows, axis=0)
        d_output = np.zeros_like(saved.output)
        names = "embedding", "class", "class_bias", "member", "member_bias"
        grads = {name: np.zeros(weights[name].shape, hidden.dtype) for name in names}
        d_hidden = self._class_gradients(weights, hidden, targets, grads)
        d_hidden += self._member_gradients(weights, hidden, targets, grads)
        d_output[rows] = d_hidden

        block_grads = self._block_gradients(block_weights, symbols, saved, d_output)
        grads["embedding"][batch_vocab] = block_grads["embedding"]
        return block_grads | grads

    def _tables(self, weights: Weights) -> Weights:
        """Precompute the input-independent tables: per-symbol projections and the masked, exponentiated position bias.

        Constants are expanded to a full window because numpy is slow to broadcast along short rows.
        """
        config = self.shape
        dtype = weights["embedding"].dtype
        tables = {
            name: weights["embedding"] @ weights[name]
            for name in ("query", "key", "value")
        }
        tables["query"] *= config.head_width**-0.5 * _LOG2_E
        tables["reach"] = np.exp(weights["distance"])[self._bias_index] * self._causal
        tables["ones"] = np.ones(
            (config.overlap + config.stride, config.head_width), dtype
        )
        tables["zeros"] = np.zeros(config.stride * config.inner_width, dtype)
        return tables

    def _encode(
        self,
        weights: Weights,
        tables: Weights,
        symbols: np.ndarray,
        output: np.ndarray | None = None,
    ) -> SimpleNamespace:
        """Run the block's forward pass. Return `output` (one row per target) and the activations saved for backprop."""
        config, saved = self.shape, SimpleNamespace()
        key_ids = symbols[:, :-1].astype(np.intp)
        query_ids = symbols[:, self.shape.overlap : -1].astype(np.intp).ravel()
        saved.own = weights["embedding"].take(query_ids, axis=0)
        saved.query = (
            tables["query"]
            .take(query_ids, axis=0)
            .reshape(len(symbols), -1, config.head_width)
        )
        saved.key, saved.value = tables["key"].take(key_ids, axis=0), tables[
            "value"
        ].take(key_ids, axis=0)

        saved.odds = saved.query @ _transpose_copy(saved.key)
        saved.sides = _clipped_exp2_inplace(saved.odds)
        saved.odds *= tables["reach"]
        saved.totals = _blocked_matmul(
            saved.odds.reshape(-1, key_ids.shape[1]), tables["ones"]
        ).reshape(len(query_ids), -1)
        saved.mixed = (saved.odds @ saved.value).reshape(len(query_ids), -1)
        saved.mixed /= saved.totals

        saved.attended = _blocked_matmul(saved.mixed, weights["mix"])
        saved.attended += saved.own
        saved.inner = _blocked_matmul(saved.attended, weights["expand"])
        by_window = saved.inner.reshape(len(symbols), -1)
        np.maximum(by_window, tables["zeros"], out=by_window)
        saved.output = _blocked_matmul(saved.inner, weights["contract"], output)
        saved.output += saved.attended
        return saved

    def _block_gradients(
        self,
        weights: Weights,
        symbols: np.ndarray,
        saved: SimpleNamespace,
        d_output: np.ndarray,
    ) -> Weights:
        """Run the backward pass of `_encode`. Overwrites the buffers in `saved`, so they cannot be reused."""
        config = self.shape
        grads = {"contract": saved.inner.T @ d_output}
        relu_mask = saved.inner > 0
        d_inner = _blocked_matmul(d_output, weights["contract"].T, saved.inner)
        d_inner *= relu_mask
        grads["expand"] = saved.attended.T @ d_inner
        d_attended = _blocked_matmul(d_inner, weights["expand"].T, saved.attended)
        d_attended += d_output
        grads["mix"] = saved.mixed.T @ d_attended
        d_mixed = _blocked_matmul(d_attended, weights["mix"].T, saved.mixed).reshape(
            saved.query.shape
        )

        attention = saved.odds
        attention /= saved.totals.reshape(saved.query.shape)[:, :, :1]
        d_value = (attention.swapaxes(1, 2) @ d_mixed).reshape(-1, config.head_width)
        d_logits = d_mixed @ _transpose_copy(saved.value)
        d_logits *= attention
        attention *= _row_sums(d_logits)
        d_logits -= attention
        _mask_clipped_gradients(d_logits, saved.sides)
        grads["distance"] = _scatter_add(
            self._bias_index, d_logits.sum(axis=0), weights["distance"]
        )
        d_query = np.matmul(d_logits, saved.key, out=d_mixed).reshape(
            len(saved.own), -1
        )
        d_query *= config.head_width**-0.5
        d_key = (d_logits.swapaxes(1, 2) @ saved.query).reshape(-1, config.head_width)
        d_key /= _LOG2_E

        grads["query"] = saved.own.T @ d_query
        d_attended += _blocked_matmul(d_query, weights["query"].T, saved.own)
        inputs = weights["embedding"].take(symbols[:, :-1].ravel(), axis=0)
        grads["key"], grads["value"] = inputs.T @ d_key, inputs.T @ d_value
        d_inputs = _blocked_matmul(d_key, weights["key"].T, inputs)
        d_inputs += _blocked_matmul(d_value, weights["value"].T)
        d_inputs.reshape(len(symbols), -1)[
            :, config.overlap * config.width :
        ] += d_attended.reshape(len(symbols), -1)
        flat_indices = (
            np.arange(weights["embedding"].size)
            .reshape(-1, config.width)
            .take(symbols[:, :-1], axis=0)
        )
        return grads | {
            "embedding": _scatter_add(flat_indices, d_inputs, weights["embedding"])
        }

    def _targets(self, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the scored output rows and their target symbols, sorted by symbol."""
        rows = concat_ranges(
            np.arange(len(windows)) * self.shape.stride, windows.scored
        )
        targets = windows.symbols[:, self.shape.overlap + 1 :].ravel()[rows]
        order = np.argsort(
            targets.astype(np.min_scalar_type(len(self._frequencies))), kind="stable"
        )
        return rows[order], targets[order]

    def _member_choices(self, targets: np.ndarray) -> list[tuple[slice, slice]]:
        """Split the sorted targets by class into (target rows, class symbols) slices. Skip single-symbol classes."""
        bounds = np.searchsorted(targets, self._class_starts).tolist()
        return [
            (rows, slice(start, end))
            for row_range, (start, end) in zip(
                pairwise(bounds), pairwise(self._class_starts.tolist()), strict=True
            )
            if end - start > 1
            for rows in _cache_sized_slices(*row_range, end - start)
        ]

    def _predict(
        self, weights: Weights, hidden: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the log probability of each target. `targets` must be sorted."""
        log_probs = np.zeros(len(targets), hidden.dtype)
        classes = self._class_of[targets]
        labels_by_level = {
            "class": classes,
            "member": targets - self._class_starts[classes],
        }
        chunks = [
            ("class", rows, slice(None))
            for rows in _cache_sized_slices(0, len(targets), len(weights["class"]))
        ]
        chunks += [("member", *chunk) for chunk in self._member_choices(targets)]

        for level, rows, candidates in chunks:
            priors = np.exp(weights[f"{level}_bias"][candidates])
            labels = labels_by_level[level][rows]
            scores = hidden[rows] @ _transpose_copy(
                weights[level][candidates] * _LOG2_E
            )
            _clipped_exp2_inplace(scores)
            label_indices = np.arange(0, scores.size, len(priors)) + labels
            log_probs[rows] += np.log(
                priors[labels] * scores.take(label_indices) / (scores @ priors)
            )
        return log_probs

    def _class_gradients(
        self, weights: Weights, hidden: np.ndarray, targets: np.ndarray, grads: Weights
    ) -> np.ndarray:
        """Accumulate the class softmax gradients into `grads` and return the gradient with respect to `hidden`."""
        projection = _transpose_copy(weights["class"] * _LOG2_E)
        priors = np.exp(weights["class_bias"])
        d_hidden = np.empty_like(hidden)
        classes = self._class_of[targets]
        for rows in _cache_sized_slices(0, len(targets), len(priors)):
            scores = hidden[rows] @ projection
            clip_signs = _clipped_exp2_inplace(scores)
            scores *= priors / (scores @ priors)[:, None]
            scores.ravel()[np.arange(0, scores.size, len(priors)) + classes[rows]] -= 1
            _mask_clipped_gradients(scores, clip_signs)
            grads["class"] += scores.T @ hidden[rows]
            grads["class_bias"] += scores.sum(axis=0)
            np.matmul(scores, weights["class"], out=d_hidden[rows])
        return d_hidden

    def _member_gradients(
        self, weights: Weights, hidden: np.ndarray, targets: np.ndarray, grads: Weights
    ) -> np.ndarray:
        """Accumulate the within-class softmax gradients into `grads` and return the gradient with respect to `hidden`.

        A batch has few targets per class, so all logits share one array and only the matrix products run per class.
        """
        member_weights = weights["member"]
        priors = np.exp(weights["member_bias"])
        classes = self._class_of[targets]
        class_starts = self._class_starts[classes]
        class_sizes = np.diff(self._class_starts)[classes]
        offsets = lengths_to_offsets(class_sizes)
        symbols = concat_ranges(class_starts, class_sizes)
        # Targets in single-symbol classes keep these initial values, which give them probability 1.
        scores, normalisers, d_hidden = (
            np.zeros(len(symbols), hidden.dtype),
            priors[targets],
            np.zeros_like(hidden),
        )
        chunks = [
            (
                rows,
                candidates,
                scores[offsets[rows.start] : offsets[rows.stop]].reshape(
                    rows.stop - rows.start, -1
                ),
            )
            for rows, candidates in self._member_choices(targets)
        ]

        for rows, candidates, chunk_scores in chunks:
            hidden[rows].dot(
                (member_weights[candidates] * _LOG2_E).T.copy(), chunk_scores
            )
        clip_signs = _clipped_exp2_inplace(scores)
        for rows, candidates, chunk_scores in chunks:
            chunk_scores.dot(priors[candidates], normalisers[rows])
        scores *= priors.take(symbols) / normalisers.repeat(class_sizes)
        scores[offsets[:-1] + targets - class_starts] -= 1
        _mask_clipped_gradients(scores, clip_signs)

        for rows, candidates, chunk_scores in chunks:
            grads["member"][candidates] += chunk_scores.T.dot(hidden[rows])
            grads["member_bias"][candidates] += np.add.reduce(chunk_scores)
            chunk_scores.dot(member_weights[candidates], d_hidden[rows])
        return d_hidden


def _cache_sized_slices(start: int, end: int, logits_per_row: int) -> list[slice]:
    """Split the rows from `start` to `end` into slices whose logits fit in the CPU cache."""
    step = _LOGITS_IN_CACHE // logits_per_row + 1
    return [
        slice(offset, min(offset + step, end)) for offset in range(start, end, step)
    ]


def _blocked_matmul(
    rows: np.ndarray, matrix: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Compute `rows @ matrix` in row blocks small enough that BLAS does not make packed copies of the operands."""
    matrix = np.ascontiguousarray(matrix)
    if out is None:
        out = np.empty((len(rows), matrix.shape[1]), rows.dtype)
    for start in range(0, len(rows), _ROWS_IN_CACHE):
        np.matmul(
            rows[start : start + _ROWS_IN_CACHE],
            matrix,
            out=out[start : start + _ROWS_IN_CACHE],
        )
    return out


def _transpose_copy(matrices: np.ndarray) -> np.ndarray:
    """Transpose the last two axes into a copy, since BLAS is slow when a small right operand is a transposed view."""
    return matrices.swapaxes(-1, -2).copy()


def _clipped_exp2_inplace(logits: np.ndarray) -> np.ndarray | None:
    """Apply exp2 in place, clipping the logits to prevent overflow and underflow.

    The bounds are checked first because that is cheaper than always clipping. If any logit reaches a bound, return a
    sign per logit: 1 at the upper bound, -1 at the lower bound and 0 in between. Otherwise return None.
    """
    clip_signs = None
    if logits.max() >= _MAX_LOGIT or logits.min() <= -_MAX_LOGIT:
        clip_signs = (logits >= _MAX_LOGIT).view(np.int8) - (
            logits <= -_MAX_LOGIT
        ).view(np.int8)
        logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits)
    np.exp2(logits, out=logits)
    return clip_signs


def _mask_clipped_gradients(
    gradient: np.ndarray, clip_signs: np.ndarray | None
) -> None:
    """Zero, in place, the gradients that would push a clipped logit further out of range.

    Such updates cannot change the output, so the logit would grow without limit. Gradients that move it back are kept.
    """
    if clip_signs is not None:
        clipped = np.flatnonzero(clip_signs != 0)
        gradient.put(clipped[gradient.take(clipped) * clip_signs.take(clipped) < 0], 0)


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum over the last axis with a matrix-vector product, which is several times faster than `sum` on a short axis."""
    width = values.shape[-1]
    return (values.reshape(-1, width) @ np.ones(width, values.dtype)).reshape(
        *values.shape[:-1], 1
    )


def _scatter_add(
    indices: np.ndarray, values: np.ndarray, like: np.ndarray
) -> np.ndarray:
    return (
        np.bincount(indices.ravel(), values.ravel(), like.size)
        .reshape(like.shape)
        .astype(like.dtype)
    )
