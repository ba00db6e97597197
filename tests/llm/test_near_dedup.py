import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    split_lowercase_words,
    prose,
    run_corpus_sql,
    with_conflicting_columns,
)
from vanewatch.llm.minhash import MinHashConfig
from vanewatch.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from vanewatch.llm.queries import NEAR_DUPLICATES_SQL, near_duplicates


def get_shingles(text):
    words = split_lowercase_words(text)
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_near_duplicates(rows):
    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    components = {doc_id: {doc_id} for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        if (
            None not in (left_id, right_id)
            and left
            and 100 * len(left & right)
            >= 75 * (len(left) + len(right) - len(left & right))
        ):
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
    return [
        (
            doc_id,
            len(shingles),
            min(components[doc_id]),
            doc_id == min(components[doc_id]),
        )
        for doc_id, shingles in shingle_sets
    ]


def make_numbered_words(start, count, prefix="w"):
    return " ".join(f"{prefix}{i}" for i in range(start, start + count))


def make_adversarial_corpus():
    """Build a corpus with many near-threshold variants, a transitive chain, a shared passage, and pairs at and just below the threshold."""
    rng = random.Random(4)
    base_words = make_numbered_words(0, 120, "b").split()
    shared_passage = prose(rng, 60)
    texts = [
        " ".join(prose(rng, 1) if rng.random() < 0.03 else word for word in base_words)
        for _ in range(150)
    ]
    texts += [make_numbered_words(9 * step, 100, "c") for step in range(40)]
    texts += [f"{shared_passage} {prose(rng, rng.randrange(5, 40))}" for _ in range(60)]
    texts += [
        make_numbered_words(0, 34),
        make_numbered_words(0, 44),
        make_numbered_words(100, 33),
        make_numbered_words(100, 44),
    ]
    texts += [
        "Two  WORDS",
        " two\twords\n",
        "words two",
        "É",
        "é",
        *["many copies of one short text"] * 30,
    ]
    rng.shuffle(texts)
    return [
        *EDGE_CASE_DOCUMENTS,
        *enumerate(texts, start=100),
        (4, make_numbered_words(100, 45)),
    ]


def test_query_matches_reference_sql(spark, sample_dir):
    columns, expected = run_corpus_sql(NEAR_DUPLICATES_SQL, sample_dir)
    result = near_duplicates(spark, sample_dir)
    assert result.columns == columns
    assert_same_rows(rows_of(result), expected)


def test_components_match_brute_force_with_small_blocks_and_no_broadcasts(
    spark, tight_limits
):
    corpus = make_adversarial_corpus()
    result = find_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, corpus)), block=16
    )
    assert Counter(rows_of(result)) == Counter(brute_force_near_duplicates(corpus))


def test_dedup_keeps_smallest_id_per_component_and_preserves_columns(spark):
    corpus = make_adversarial_corpus()
    docs = with_conflicting_columns(make_documents_df(spark, corpus))
    expected = [
        row
        for row, (*_, is_kept) in zip(
            docs.collect(), brute_force_near_duplicates(corpus), strict=True
        )
        if is_kept
    ]
    assert Counter(drop_near_duplicates(docs).collect()) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_signature_match_counts_follow_binomial_distribution():
    config = MinHashConfig()
    texts = [
        make_numbered_words(1_000 * pair_index, num_words)
        for pair_index in range(2_000)
        for num_words in (64, 84)
    ]
    signatures = config.signatures(config.shingle_sets(pa.array(texts)))
    match_counts = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert match_counts.mean() == pytest.approx(0.75 * config.hashes, rel=0.005)
    assert match_counts.var() == pytest.approx(0.75 * 0.25 * config.hashes, rel=0.15)

    left_indices = np.arange(0, len(texts) - 2, 2)
    assert len(config.plausible(signatures, left_indices, left_indices + 1)[0]) == len(
        left_indices
    )
    assert len(config.plausible(signatures, left_indices, left_indices + 2)[0]) == 0


@pytest.mark.parametrize(
    "similarity", [MinHashConfig(), MinHashConfig(threshold=0.9, miss_probability=0.01)]
)
def test_banding_and_pruning_stay_within_miss_probability(similarity):
    match_prob = similarity.threshold
    prune_prob = sum(
        math.comb(num_hashes, num_matches)
        * match_prob**num_matches
        * (1 - match_prob) ** (num_hashes - num_matches)
        for num_hashes, min_matches in similarity.least_matches.items()
        for num_matches in range(min_matches)
    )
    assert (
        0
        < prune_prob + (1 - match_prob**similarity.band_hashes) ** similarity.bands
        <= similarity.miss_probability
    )
