"""Exact corpus word counts, and the add-half smoothed unigram score used as a language model baseline.

A text's tokens are its ASCII-lowercased words followed by one end token. The vocabulary is unbounded, so only the most
frequent words are broadcast. They cover nearly all tokens; the rest are looked up with a join, which avoids skew
because the hot keys have already been removed.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vanewatch.llm.tasks import map_slices, text_or_empty
from vanewatch.llm.words import Words, split_words
from vanewatch.sources.workspace import materialize_to_temp_table

# Words never contain a space, so it is safe to use as the end-of-text token.
END_TOKEN = " "

TOKEN_STATS_SCHEMA = (
    "n_tokens long, n_frequent long, frequent_sum double, rare_words array<string>"
)

# Per-word overhead in the broadcast: an offset and a count.
_ENTRY_BYTES = 12


@dataclass(frozen=True)
class FrequentWords:
    words: pa.StringArray
    counts: np.ndarray

    def tally(self, words: Words) -> dict:
        """Return the `TOKEN_STATS_SCHEMA` columns: each text's partial score from frequent tokens, and its rare ones."""
        tokens = _append_end_token(words)
        indices = (
            pc.index_in(self.words, value_set=tokens.distinct).fill_null(-1).to_numpy()
        )
        counts = np.zeros(len(tokens.distinct), np.int64)
        counts[indices[indices >= 0]] = self.counts[indices >= 0]
        rare_tokens = tokens.texts.where((counts == 0)[tokens.texts.values])
        log_counts = np.where(counts > 0, np.log10(counts + 0.5), 0)[
            tokens.texts.values
        ]
        return {
            "n_tokens": tokens.texts.lengths,
            "n_frequent": tokens.texts.lengths - rare_tokens.lengths,
            "frequent_sum": tokens.texts.with_values(log_counts).sums(),
            "rare_words": pa.ListArray.from_arrays(
                rare_tokens.offsets.astype(np.int32),
                tokens.distinct.take(rare_tokens.values),
            ),
        }


class WordCounts:
    """Word counts over `docs(text)`: `table(word, count)`, the total number of `tokens` and the `distinct` count."""

    def __init__(self, docs: DataFrame):
        partial_counts_df = map_slices(
            docs.select(text_or_empty()), _count_words, "word string, count long"
        )
        self.table = materialize_to_temp_table(
            partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
        )
        count_aggs = (
            F.count("*").alias("words"),
            F.sum("count").alias("tokens"),
            F.min("count").alias("least"),
        )
        size_agg = F.sum(F.octet_length("word") + _ENTRY_BYTES).alias("size")
        tiers_df = self.table.groupBy(F.length(F.bin("count"))).agg(
            *count_aggs, size_agg
        )
        self._tiers = sorted(tiers_df.collect(), key=lambda tier: -tier.least)
        self.tokens, self.distinct = (
            sum(tier[name] for tier in self._tiers) for name in ("tokens", "words")
        )

    def frequent(self, max_bytes: int) -> FrequentWords:
        """Collect the most frequent words, taking as many whole frequency tiers as fit in `max_bytes`."""
        min_count = self.tokens + 1
        for tier in self._tiers:
            if (max_bytes := max_bytes - tier.size) >= 0:
                min_count = tier.least
        table = self.table.where(F.col("count") >= min_count).toArrow()
        return FrequentWords(
            table["word"].combine_chunks().cast(pa.string()), table["count"].to_numpy()
        )

    def complete(self, token_stats_df: DataFrame) -> DataFrame:
        """Add `n_known`, `train_tokens` and `base_score` to a DataFrame with the `TOKEN_STATS_SCHEMA` columns.

        The score is the sum over a text's tokens of log10((count + 0.5) / (tokens + 0.5 * (distinct + 1))).
        """
        indexed_df = materialize_to_temp_table(
            token_stats_df.withColumn("row", F.monotonically_increasing_id())
        )
        rare_words_df = indexed_df.select(
            "row", F.explode("rare_words").alias("word")
        ).join(self.table, "word")
        rare_sum = F.sum(F.log10(F.col("count") + 0.5))
        rare_stats_df = rare_words_df.groupBy("row").agg(
            F.count("*").alias("n_rare"), rare_sum.alias("rare_sum")
        )
        n_known = F.col("n_frequent") + F.zeroifnull("n_rare")
        log_count_sum = (
            F.col("frequent_sum")
            + F.zeroifnull("rare_sum")
            + (F.col("n_tokens") - n_known) * math.log10(0.5)
        )
        score = log_count_sum - F.col("n_tokens") * math.log10(
            self.tokens + 0.5 * (self.distinct + 1)
        )
        new_columns = {
            "n_known": n_known,
            "train_tokens": F.lit(self.tokens).cast("long"),
            "base_score": score,
        }
        return indexed_df.join(rare_stats_df, "row", "left").withColumns(new_columns)


def _append_end_token(words: Words) -> Words:
    return Words(
        pa.concat_arrays([words.distinct, pa.array([END_TOKEN])]),
        words.texts.ending_with(len(words.distinct)),
    )


def _count_words(batch: pa.RecordBatch) -> dict:
    tokens = _append_end_token(split_words(batch["text"], lower=True))
    counts = np.bincount(tokens.texts.values)
    return {"word": tokens.distinct.filter(counts > 0), "count": counts[counts > 0]}
