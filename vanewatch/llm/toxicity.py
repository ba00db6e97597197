"""Toxicity scoring with a factorization machine over hashed terms.

A term is a word or a stem (a short word prefix), so the model generalizes to unseen inflections. Terms are hashed into
a fixed-size table, large enough that harmless words rarely collide with an insult. The model learns a weight for every
slot seen in training, plus latent factors for pairwise interactions, such as an insult occurring with the name of a
group. Scoring is a single pass over whole texts with no shuffle.
"""

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vanewatch.llm.factorization import (
    FeatureStats,
    FactorizationMachine,
    FitConfig,
    make_prior_model,
    fit,
)
from vanewatch.llm.ragged import Ragged, find, lengths_to_offsets
from vanewatch.llm.tasks import make_arrow_udf, map_slices, chunk_ranges, text_or_empty
from vanewatch.llm.words import WordCache, Words, split_words
from vanewatch.sources.workspace import checkpoint_eagerly

_STEM_LENGTHS = range(4, 9)
_WORD_PATTERN = re.compile(r"\w+")
_NUM_HASH_SLOTS = 1 << 22
_ENTRIES_AT_ONCE = 1_000_000
_WORDS_AT_ONCE = 200_000
_EXAMPLES_SCHEMA = (
    "key long, clean double, toxic double, copies long, length long, terms binary"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Up to `examples_per_label` distinct texts per label are sampled by hash and fit on the driver.

    Every term in the sample is used. A term with a G statistic of at least `least_evidence` is considered predictive
    on its own; the further it falls below that threshold, the more its weight is regularized.
    """

    examples_per_label: int = 20_000
    least_evidence: float = 10.8
    fitting: FitConfig = FitConfig()


@dataclass(frozen=True)
class TermVocabulary:
    """The sorted hash slots seen in training, and the fraction of training texts that contain each."""

    slots: np.ndarray
    shares: np.ndarray

    def among(self, words: pa.StringArray) -> tuple[np.ndarray, Ragged]:
        """Return the sorted vocabulary indices of the distinct words' terms, and each word's positions in that list."""
        hashed = _get_term_cache()(words)
        # Deduplicate and sort first: words share stems, and lookups are much faster in ascending than in random order.
        slots, inverse = np.unique(hashed.values, return_inverse=True)
        indices, is_known = find(self.slots, slots)
        positions = np.cumsum(is_known, dtype=np.int32) - 1
        return indices[is_known], hashed.with_values(positions.take(inverse)).where(
            is_known.take(inverse)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier. It stores a few parameters per used hash slot, so its size is bounded for any corpus."""

    terms: TermVocabulary
    machine: FactorizationMachine

    def scores(self, texts: pa.StringArray) -> pa.DoubleArray:
        """Score the texts in chunks, using only the model parameters for the terms they contain."""
        words = split_words(texts, lower=True)
        term_indices, terms_per_word = self.terms.among(words.distinct)
        submodel = self.machine.of(term_indices)
        doc_freqs = self.terms.shares[term_indices]
        score_chunks = [np.zeros(0)]
        for start, end in chunk_ranges(words.texts.lengths, _WORDS_AT_ONCE):
            chunk = Words(words.distinct, words.texts.take(np.arange(start, end)))
            features, counts = _count_values_per_row(
                chunk.expand(terms_per_word), len(term_indices)
            )
            score_chunks.append(
                submodel.probabilities(
                    features,
                    _weight_term_counts(
                        counts.astype(np.float32), doc_freqs[features.values]
                    ),
                )
            )
        return pa.array(np.concatenate(score_chunks))

    def score(self, spark: SparkSession) -> Column:
        """Return the probability that `text` is toxic. Null or empty text has no terms and gets the base rate."""
        return make_arrow_udf(spark, self.scores, "double")(text_or_empty())


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the texts in `docs(doc_id, text)` that `labels(doc_id, toxic)` marks as 0 or 1.

    Null ids and labels are ignored, and a document with conflicting labels counts as toxic. Duplicate texts become one
    example, labelled with the fraction of them that are toxic. If only one class is present, the model predicts it for
    every text; with no labels it predicts 0.5.
    """
    texts_df = docs.select("doc_id", text_or_empty())
    sample_df = F.broadcast(
        _sample_per_label(texts_df, labels, config.examples_per_label)
    )
    examples_df = (
        texts_df.join(sample_df, "doc_id")
        .where(F.xxhash64("text") == F.col("key"))
        .dropDuplicates(["key"])
    )
    return _fit_model(
        map_slices(examples_df, _encode_examples, _EXAMPLES_SCHEMA)
        .toArrow()
        .sort_by("key"),
        config,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` (1 if `score >= threshold`) for each row of `docs(doc_id, text)`."""
    scored_df = docs.select("doc_id", model.score(docs.sparkSession).alias("score"))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows that score below `threshold`, keeping all columns."""
    return docs.where(model.score(docs.sparkSession) < threshold)


def _sample_per_label(
    texts_df: DataFrame, labels_df: DataFrame, max_per_label: int
) -> DataFrame:
    """Sample up to `max_per_label` distinct texts per label, each with its hash `key`, one id and its `copies` count.

    `clean` and `toxic` are sample weights: the number of distinct labelled texts of each class that the row represents.
    """
    valid_labels_df = labels_df.where(
        F.col("doc_id").isNotNull() & F.col("toxic").cast("int").isin(0, 1)
    )
    doc_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")
    )
    keyed_df = (
        texts_df.select("doc_id", F.xxhash64("text").alias("key"))
        .distinct()
        .join(doc_labels_df, "doc_id")
    )
    agg_exprs = (
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("copies"),
        F.avg("toxic").alias("share"),
    )
    toxic_fraction = F.col("share")
    deduped_df = checkpoint_eagerly(
        keyed_df.groupBy("key")
        .agg(*agg_exprs)
        .withColumn("label", (toxic_fraction >= 0.5).cast("int"))
    )
    label_counts = dict(deduped_df.groupBy("label").count().collect())

    def sample_label(label: int) -> DataFrame:
        sample_weight = max(1.0, label_counts.get(label, 0) / max_per_label)
        sample_df = (
            deduped_df.where(F.col("label") == label)
            .orderBy("key")
            .limit(max_per_label)
        )
        return sample_df.withColumns(
            {
                "clean": sample_weight * (1 - toxic_fraction),
                "toxic": sample_weight * toxic_fraction,
            }
        )

    return checkpoint_eagerly(
        sample_label(0).union(sample_label(1)).drop("share", "label")
    )


def _encode_examples(batch: pa.RecordBatch) -> dict:
    """Encode each text's `terms` as delta-encoded slots followed by their counts.

    The column is compressed because all examples are collected to the driver.
    """
    words = split_words(batch["text"], lower=True)
    slots, counts = _count_values_per_row(
        words.expand(_get_term_cache()(words.distinct)), _NUM_HASH_SLOTS
    )
    rows = zip(slots, slots.with_values(counts), strict=True)
    terms = [
        zlib.compress(
            np.array([np.diff(row_slots, prepend=0), row_counts], np.int32).tobytes(), 1
        )
        for row_slots, row_counts in rows
    ]
    columns = {name: batch[name] for name in ("key", "clean", "toxic", "copies")}
    return columns | {"length": slots.lengths, "terms": pa.array(terms, pa.binary())}


def _fit_model(examples: pa.Table, config: TrainingConfig) -> ToxicityModel:
    clean, toxic, copies = (
        examples[name].to_numpy() for name in ("clean", "toxic", "copies")
    )
    sample_weights = clean + toxic
    labels = toxic / sample_weights
    if not (clean.any() and toxic.any()):
        prior_model = make_prior_model(
            copies @ labels, copies @ (1 - labels), config.fitting
        )
        return ToxicityModel(
            TermVocabulary(np.zeros(0, np.int64), np.zeros(0)), prior_model
        )

    vocabulary, features, values = _build_features(examples)
    del examples
    pa.default_memory_pool().release_unused()
    feature_stats = _compute_feature_stats(
        features,
        values,
        labels,
        sample_weights,
        len(vocabulary.slots),
        config.least_evidence,
    )
    return ToxicityModel(
        vocabulary,
        fit(features, values, labels, sample_weights, feature_stats, config.fitting),
    )


def _build_features(examples: pa.Table) -> tuple[TermVocabulary, Ragged, np.ndarray]:
    """Return the vocabulary of used slots, each example's indices into it, and the corresponding feature values."""
    offsets = lengths_to_offsets(examples["length"].to_numpy())
    doc_counts = np.zeros(_NUM_HASH_SLOTS, np.int32)
    features = Ragged(np.empty(offsets[-1], np.int32), offsets)
    values = np.empty(offsets[-1], np.float32)
    for compressed, slots, counts in zip(
        examples["terms"], features, features.with_values(values), strict=True
    ):
        deltas, counts[:] = np.split(
            np.frombuffer(zlib.decompress(compressed.as_py()), np.int32), 2
        )
        slots[:] = np.cumsum(deltas)
        doc_counts[slots] += 1
    used_slots = np.flatnonzero(doc_counts)
    slot_to_index = np.cumsum(doc_counts > 0, dtype=np.int32) - 1
    vocabulary = TermVocabulary(
        used_slots.astype(np.uint32),
        (doc_counts[used_slots] / len(features)).astype(np.float32),
    )
    for _, entries in _stretches(features):
        features.values[entries] = slot_to_index[features.values[entries]]
        values[entries] = _weight_term_counts(
            values[entries], vocabulary.shares[features.values[entries]]
        )
    return vocabulary, features, values


def _compute_feature_stats(
    features: Ragged,
    values: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    num_features: int,
    g_threshold: float,
) -> FeatureStats:
    residuals = sample_weights * (labels - np.average(labels, weights=sample_weights))
    doc_counts, toxic_counts, sum_squares = np.zeros((3, num_features))
    for rows, entries in _stretches(features):
        doc_counts += np.bincount(features.values[entries], minlength=num_features)
        toxic_counts += np.bincount(
            features.values[entries],
            np.repeat(labels[rows], features.lengths[rows]),
            num_features,
        )
        sum_squares += np.bincount(
            features.values[entries], values[entries] ** 2, num_features
        )
    g_stats = _g_statistic(
        doc_counts - toxic_counts, toxic_counts, (1 - labels).sum(), labels.sum()
    )
    penalty_scale = (
        1 - np.clip(g_stats / g_threshold, 0, 1)
        if g_threshold
        else np.zeros(num_features)
    )
    return FeatureStats(
        doc_counts,
        np.sqrt(sum_squares * np.mean(residuals**2)).astype(np.float32),
        penalty_scale.astype(np.float32),
    )


def _g_statistic(
    clean_counts: np.ndarray,
    toxic_counts: np.ndarray,
    total_clean: float,
    total_toxic: float,
) -> np.ndarray:
    """Return twice the log-likelihood ratio against the null hypothesis that a term is independent of the label."""

    def log_likelihood(successes: np.ndarray, trials: float) -> np.ndarray:
        return sum(
            count * np.log(np.where(count > 0, count / trials, 1))
            for count in (successes, trials - successes)
        )

    alt_log_likelihood = log_likelihood(clean_counts, total_clean) + log_likelihood(
        toxic_counts, total_toxic
    )
    return 2 * (
        alt_log_likelihood
        - log_likelihood(clean_counts + toxic_counts, total_clean + total_toxic)
    )


def _weight_term_counts(counts: np.ndarray, doc_freqs: np.ndarray) -> np.ndarray:
    """Apply saturating TF-IDF weighting, which down-weights terms that occur in most texts.

    Counts saturate, fastest for common terms, so that text length alone does not raise or lower the score.
    """
    idf = np.clip(-np.log(doc_freqs) / 3, 0.2, 1)
    return 2 * idf * counts / (counts + 2 * idf)


def _stretches(rows: Ragged) -> Iterator[tuple[slice, slice]]:
    """Yield row and entry slices for consecutive chunks, sized to keep temporary arrays small."""
    for start, end in chunk_ranges(rows.lengths, _ENTRIES_AT_ONCE):
        yield slice(start, end), slice(rows.offsets[start], rows.offsets[end])


def _count_values_per_row(rows: Ragged, upper_bound: int) -> tuple[Ragged, np.ndarray]:
    """Return each row's distinct values and their counts. All values must be below `upper_bound`."""
    # Shift each row into its own key range so that one sort covers all rows. Narrower dtypes sort faster.
    row_bases = np.arange(len(rows) + 1) * upper_bound
    keys = np.repeat(
        row_bases[:-1].astype(np.int32 if row_bases[-1] < 2**31 else np.int64),
        rows.lengths,
    )
    keys += rows.values
    keys, counts = np.unique(keys, return_counts=True)
    offsets = np.searchsorted(keys, row_bases)
    return Ragged(keys - np.repeat(row_bases[:-1], np.diff(offsets)), offsets), counts


@cache
def _get_term_cache() -> WordCache:
    return WordCache(_hash_word_terms)


def _hash_word_terms(words: pa.StringArray) -> Ragged:
    """Return the hash slots of each word's terms: every run of word characters plus a trailing space, and its stems."""
    casefolded = map(str.casefold, words.to_numpy(zero_copy_only=False))
    tokens_per_word = pa.array(
        list(map(_WORD_PATTERN.findall, casefolded)), pa.list_(pa.string())
    )
    tokens = tokens_per_word.flatten()
    is_long_enough = pc.utf8_length(tokens).to_numpy()[:, None] >= [0, *_STEM_LENGTHS]
    slots = np.empty(is_long_enough.shape, np.uint32)
    slots[:, 0] = _hash_terms(pc.binary_join_element_wise(tokens, "", " "))
    for column, length in enumerate(_STEM_LENGTHS, 1):
        rows = np.flatnonzero(is_long_enough[:, column])
        slots[rows, column] = _hash_terms(
            pc.utf8_slice_codeunits(tokens.take(rows), 0, length)
        )
    return Ragged(
        slots[is_long_enough], lengths_to_offsets(is_long_enough.sum(axis=1))
    ).joined(tokens_per_word.offsets.to_numpy())


def _hash_terms(terms: pa.StringArray) -> np.ndarray:
    encoded = terms.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return (
        np.fromiter(map(xxhash.xxh32_intdigest, encoded), np.uint32, len(encoded))
        % _NUM_HASH_SLOTS
    )
