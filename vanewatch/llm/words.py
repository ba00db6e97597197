"""Dictionary-encoded text. A batch has far fewer distinct words than total words, so costly work runs once for each."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from vanewatch.llm.ragged import Ragged


@dataclass(frozen=True)
class Words:
    """The vocabulary of a batch of texts, with each text encoded as indices into it."""

    distinct: pa.StringArray
    texts: Ragged

    @classmethod
    def of(cls, words: pa.StringArray, offsets: np.ndarray) -> "Words":
        """Dictionary-encode a flat array of words, given the start offset of each text."""
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, Ragged(encoded.indices.to_numpy(), offsets))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        words = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))

    def expand(self, word_values: Ragged) -> Ragged:
        """Replace each word with its row in `word_values` and concatenate the rows per text."""
        return word_values.take(self.texts.values).joined(self.texts.offsets)


def split_words(texts: pa.StringArray, lower: bool = False) -> Words:
    """Split texts on ASCII whitespace. `lower` lowercases A-Z only. Null texts yield no words."""
    texts = texts.cast(pa.string()).fill_null("")
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    words = Words.of(word_lists.values, word_lists.offsets.to_numpy().astype(np.int64))
    # Drop the empty tokens produced by leading or trailing whitespace.
    empty_idx = pc.index(words.distinct, "").as_py()
    return (
        words
        if empty_idx < 0
        else Words(words.distinct, words.texts.where(words.texts.values != empty_idx))
    )


class WordCache:
    """Memoizes a per-word function in flat arrays, with a size limit of `most_bytes`.

    When the cache is full, the newer half is evicted: frequent words appear early, so they are in the older half.
    """

    def __init__(
        self,
        compute: Callable[[pa.StringArray], Ragged],
        most_bytes: int = 48 * 1024 * 1024,
    ):
        self._compute = compute
        self._most_bytes = most_bytes
        self._words = pa.array([], pa.string())
        self._results = compute(self._words)

    def __call__(self, words: pa.StringArray) -> Ragged:
        """Return the result for each word, computing only cache misses. `words` must be distinct."""
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        new_words = words.take(misses)
        chunks = [
            self._compute(new_words[start : start + 16_384])
            for start in range(0, len(misses), 16_384)
        ]
        self._words, self._results = pa.concat_arrays(
            [self._words, new_words]
        ), Ragged.stacked([self._results, *chunks])
        results = self._results.take(cache_indices)

        if (
            self._words.nbytes
            + self._results.values.nbytes
            + self._results.offsets.nbytes
            > self._most_bytes
        ):
            older_half = np.arange(len(self._words) // 2)
            self._words, self._results = self._words.take(
                older_half
            ), self._results.take(older_half)
        return results
