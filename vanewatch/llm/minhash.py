"""Word shingles, MinHash signatures, and a sequential Bayesian test (Satuluri and Parthasarathy, VLDB 2012)."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash

from vanewatch.llm.ragged import (
    Ragged,
    find,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from vanewatch.llm.tasks import chunk_ranges
from vanewatch.llm.words import split_words

# Sized so that a batch of shingles stays in the CPU cache while every permutation is applied.
_SHINGLES_PER_BATCH = 50_000


@dataclass(frozen=True)
class MinHashConfig:
    """Two texts match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least `threshold`.

    The false negative rate is at most `miss_probability` for a pair exactly at the threshold, and far lower above it.
    Half of that error budget determines the number of LSH bands and the other half the pruning bounds.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    miss_probability: float = 1e-6
    band_hashes: int = 5
    batch_hashes: int = 48

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError("threshold and miss_probability must lie between 0 and 1")

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss_probability / 2)
            / math.log1p(-(self.threshold**self.band_hashes))
        )

    @property
    def hashes(self) -> int:
        return self.bands * self.band_hashes

    @cached_property
    def least_matches(self) -> dict[int, int]:
        """Map the number of hashes compared after each batch to the minimum matches a pair needs to avoid pruning.

        With a uniform prior, `m` matches in `n` give the similarity the posterior Beta(m + 1, n - m + 1). Its mass
        above `t` is the probability of at most `m` successes in `n + 1` trials at rate `t`. A pair is pruned when that
        mass is below the batch's share of the miss probability; the factor `1 - t` makes the bound hold for any prior.
        """
        p = self._exact_threshold
        batch_ends = [
            *range(self.batch_hashes, self.hashes, self.batch_hashes),
            self.hashes,
        ]
        bound = self.miss_probability / 2 / len(batch_ends) * (1 - self.threshold)

        def compute_min_matches(trials: int) -> int:
            pmf = (
                math.comb(trials, k) * p**k * (1 - p) ** (trials - k)
                for k in range(trials)
            )
            return sum(cdf < bound for cdf in accumulate(pmf))

        return {
            n_compared: compute_min_matches(n_compared + 1) for n_compared in batch_ends
        }

    def shingle_sets(self, texts: pa.StringArray) -> Ragged:
        """Return each text's sorted, distinct 64-bit shingle hashes. A non-empty text that is too short has just one."""
        words = split_words(texts, lower=True)
        lengths = words.texts.lengths
        padding = self.shingle_words - 1
        starts = lengths_to_offsets(lengths + padding)
        padded = np.zeros(starts[-1] + padding, np.uint64)
        padded[concat_ranges(starts[:-1], lengths)] = words.hashes()[words.texts.values]
        hashes = sum(
            padded[i : i + starts[-1]] * multiplier
            for i, multiplier in enumerate(_hash_multipliers(self.shingle_words))
        )

        counts = np.maximum(lengths - padding, lengths > 0)
        shingles = Ragged(
            hashes[concat_ranges(starts[:-1], counts)], lengths_to_offsets(counts)
        )
        for row in shingles:
            row.sort()
        is_first = run_start_mask(shingles.values)
        is_first[shingles.offsets[:-1][counts > 0]] = True
        return shingles.where(is_first)

    def signatures(self, sets: Ragged) -> np.ndarray:
        """Return one signature per set: 16 bits of its minimum under each permutation, or zeros for an empty set."""
        signatures = np.zeros((len(sets), self.hashes), np.uint16)
        non_empty = np.flatnonzero(sets.lengths)
        elements = (sets.values >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        multipliers = _hash_multipliers(self.hashes).astype(np.uint32)
        for start, end in chunk_ranges(sets.lengths[non_empty], _SHINGLES_PER_BATCH):
            rows = non_empty[start:end]
            block = elements[sets.offsets[rows[0]] : sets.offsets[rows[-1] + 1]]
            offsets, permuted = sets.offsets[rows] - sets.offsets[
                rows[0]
            ], np.empty_like(block)
            min_hashes = [
                np.minimum.reduceat(
                    np.multiply(block, multiplier, out=permuted), offsets
                )
                for multiplier in multipliers
            ]
            signatures[rows] = (np.stack(min_hashes, axis=1) >> 1).astype(np.uint16)
        return signatures

    def plausible(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate pairs that pass the test after every batch of hashes. Most are pruned by the first."""
        matches, start = np.zeros(len(left), np.int64), 0
        for end, min_matches in self.least_matches.items():
            batch = np.ascontiguousarray(signatures[:, start:end])
            matches += (batch.take(left, axis=0) == batch.take(right, axis=0)).sum(
                axis=1, dtype=np.uint16
            )
            keep = matches >= min_matches
            left = left[keep]
            right = right[keep]
            matches = matches[keep]
            start = end
        return left, right

    def first_shared_band(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the index of the first matching band for each pair of signatures. Assumes at least one matches."""
        return (
            (left == right)
            .reshape(-1, self.bands, self.band_hashes)
            .all(axis=2)
            .argmax(axis=1)
        )

    def links(self, index: "SetIndex", shingles: np.ndarray) -> np.ndarray:
        """Return a mask of the indexed sets whose exact Jaccard similarity with `shingles` meets the threshold."""
        overlap, (numerator, denominator) = (
            index.shared_with(shingles),
            self._exact_threshold.as_integer_ratio(),
        )
        return (overlap > 0) & (
            overlap * denominator >= (index.sizes + len(shingles) - overlap) * numerator
        )

    @cached_property
    def _exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator()


class SetIndex:
    """An inverted index for computing the intersection size of a query set with every indexed set at once."""

    def __init__(self, sets: Ragged):
        order = np.argsort(sets.values)
        starts = np.flatnonzero(run_start_mask(sets.values[order]))
        self.sizes = sets.lengths
        self._elements = sets.values[order[starts]]
        self._holders = Ragged(sets.row_numbers()[order], np.append(starts, len(order)))

    def shared_with(self, elements: np.ndarray) -> np.ndarray:
        positions, exists = find(self._elements, elements)
        return np.bincount(
            self._holders.take(positions[exists]).values, minlength=len(self.sizes)
        )


def _hash_multipliers(count: int) -> np.ndarray:
    """Return pseudo-random 64-bit multipliers that are identical on every machine."""
    return np.array(
        [xxhash.xxh3_64_intdigest(b"", seed) | 1 for seed in range(count)], np.uint64
    )
