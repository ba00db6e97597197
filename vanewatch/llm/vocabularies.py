"""Pretrained tokenizers wrapped as batch encoders that are serialized to the executors with their vocabulary."""

import os
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from vanewatch.llm.ragged import Ragged
from vanewatch.llm.tasks import chunk_ranges
from vanewatch.llm.words import WordCache, split_words

# Detects whether a tokenizer discards whitespace, as opposed to preserving it or merging words across it.
_WHITESPACE_PROBE_TEXT = " It's  of the\tpeople,\n\n1 2 \x0b\x0c\r. . é "

# Limit the input per call, because the `tokenizers` library allocates a large record for every token.
_BYTES_PER_CALL = 256 * 1024


class Encoder(Protocol):
    """Encodes texts as token ids. Must be picklable."""

    @property
    def vocabulary_size(self) -> int: ...

    def encode(self, texts: pa.StringArray) -> Ragged: ...


def resolve_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder, name)


@dataclass(frozen=True)
class JsonTokenizer:
    """A tokenizer in the JSON format of the `tokenizers` library. It adds no special tokens and never truncates."""

    definition: str

    @classmethod
    def load(cls, path: str | Path) -> "JsonTokenizer":
        return cls(Path(path).read_text(encoding="utf-8"))

    @property
    def vocabulary_size(self) -> int:
        return _get_cached_tokenizer(self.definition).tokenizer.get_vocab_size()

    def encode(self, texts: pa.StringArray) -> Ragged:
        return _get_cached_tokenizer(self.definition).encode(texts)


class _LoadedTokenizer:
    """A deserialized tokenizer. If it discards whitespace, a word's ids are context-independent and are cached."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        full_text_ids = self._encode_each(pa.array([_WHITESPACE_PROBE_TEXT]))
        per_word_ids = self._encode_each(pa.array(_WHITESPACE_PROBE_TEXT.split()))
        self._memo = (
            WordCache(self._encode_each)
            if np.array_equal(full_text_ids.values, per_word_ids.values)
            else None
        )

    def encode(self, texts: pa.StringArray) -> Ragged:
        if self._memo is None:
            return self._encode_each(texts.fill_null(""))
        words = split_words(texts)
        return words.expand(self._memo(words.distinct))

    def _encode_each(self, texts: pa.StringArray) -> Ragged:
        chunks = [Ragged.from_lists([])]
        for start, end in chunk_ranges(
            Ragged.from_bytes(texts).lengths, _BYTES_PER_CALL
        ):
            strings = texts[start:end].to_numpy(zero_copy_only=False).tolist()
            encodings = self.tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            chunks.append(Ragged.from_lists([encoding.ids for encoding in encodings]))
        return Ragged.stacked(chunks)


# Each Python worker reuses its tokenizer and word cache across tasks.
_get_cached_tokenizer = lru_cache(maxsize=1)(_LoadedTokenizer)
