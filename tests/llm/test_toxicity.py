import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import example, given
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    prose,
    deterministic_settings,
    read_sample_rows,
    with_conflicting_columns,
)
from vanewatch.llm.factorization import FactorizationMachine
from vanewatch.llm.queries import toxicity_scores
from vanewatch.llm.ragged import Ragged, find
from vanewatch.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)


def train_model(spark, examples, config=TrainingConfig()):
    docs = make_documents_df(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
    )
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(examples)]
    training_dfs = with_conflicting_columns(docs), spark.createDataFrame(
        labels, "doc_id long, toxic int"
    )
    return train_toxicity(*training_dfs, config)


def reference_slot_counts(text):
    """Count a text's terms per hash slot, hashing one term at a time."""
    terms = []
    for word in re.findall(r"\w+", (text or "").casefold()):
        terms += [
            word + " ",
            *(word[:length] for length in range(4, 9) if length <= len(word)),
        ]
    return Counter(xxhash.xxh32_intdigest(term.encode()) % 2**22 for term in terms)


def reference_score(model, text):
    """Score a single text using the full model."""
    slot_counts = reference_slot_counts(text)
    indices = np.flatnonzero(np.isin(model.terms.slots, list(slot_counts)))
    counts = np.array(
        [slot_counts[slot] for slot in model.terms.slots[indices]], np.float32
    )
    idf = np.clip(-np.log(model.terms.shares[indices]) / 3, 0.2, 1)
    return model.machine.probabilities(
        Ragged.from_lists([indices]), 2 * idf * counts / (counts + 2 * idf)
    )[0]


@pytest.fixture(scope="module")
def examples():
    """Return labeled examples whose synthetic toxic terms all share the stem "grumb"."""
    rng = random.Random(2)
    make_insult = lambda: "grumb" + rng.choice(["le", "er", "ish", "ling"])
    toxic = [
        (f"{prose(rng, 20)} {make_insult()} {prose(rng, 9)} {make_insult()}.", 1)
        for _ in range(80)
    ]
    return (
        toxic
        + [(prose(rng, 30), 0) for _ in range(400)]
        + [(None, 0), ("", 0), ("grumble", None)]
    )


@pytest.fixture(scope="module")
def model(spark, examples):
    return train_model(spark, examples)


def test_factorization_machine_matches_pairwise_sum_and_numerical_gradients():
    rng = np.random.default_rng(0)
    fm = FactorizationMachine(
        rng.normal(size=1), rng.normal(size=5), rng.normal(size=(5, 3)) / 2
    )
    rows = Ragged.from_lists([[0, 2, 4], [], [1, 2]])
    values = rng.random(5)
    labels = np.array([1, 0, 0])
    entries = list(zip([0, 2, 4], values, strict=False))
    interactions = sum(
        fm.factors[i] @ fm.factors[j] * x * y
        for (i, x), (j, y) in combinations(entries, 2)
    )
    log_odds = fm.bias[0] + sum(fm.weights[i] * x for i, x in entries) + interactions
    assert fm.probabilities(rows, values)[0] == pytest.approx(
        1 / (1 + np.exp(-log_odds))
    )

    def loss():
        return -np.log(np.abs(1 - labels - fm.probabilities(rows, values))).sum()

    for name, gradient in fm.gradients(rows, values, labels, np.ones(3)).items():
        for index in np.ndindex(gradient.shape):
            base_loss = loss()
            getattr(fm, name)[index] += 1e-7
            assert (loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_learns_non_additive_feature_interaction(spark):
    # Synthetic XOR data: each word is toxic for one fictional group and benign for the other.
    rng = random.Random(3)
    cases = {"wug zorps": 1, "wug blicks": 0, "fep zorps": 0, "fep blicks": 1}
    model = train_model(
        spark,
        [
            (f"{prose(rng, 6, 9)} {pair}", toxic)
            for pair, toxic in [*cases.items()] * 150
        ],
    )
    scores = model.scores(
        pa.array([f"{prose(rng, 6, 9)} {pair}" for pair in cases])
    ).to_pylist()
    assert scores == pytest.approx(list(cases.values()), abs=0.2)


def test_learns_interaction_in_large_vocabulary_with_frequent_noise_terms(spark):
    # Synthetic XOR data: each word is toxic for one fictional group and benign for the other.
    rng = random.Random(3)
    cases = {"wug zorps": 1, "wug blicks": 0, "fep zorps": 0, "fep blicks": 1}

    def make_text(pair):
        return " ".join(
            [*(f"s{i}" for i in rng.sample(range(50), 40)), prose(rng, 30), pair]
        )

    model = train_model(
        spark, [(make_text(pair), toxic) for pair, toxic in [*cases.items()] * 150]
    )
    for pair, toxic in cases.items():
        scores = model.scores(pa.array([make_text(pair) for _ in range(50)])).to_numpy()
        assert (
            scores.mean() == pytest.approx(toxic, abs=0.3)
            and ((scores >= 0.7) == toxic).mean() >= 0.9
        )


def test_training_deduplicates_repeated_long_clean_text(spark, examples):
    long_example = (" ".join(f"{i}word" for i in range(2_500)), 0)
    # A synthetic toxic term that is rare in the labeled data.
    rare_examples = [
        (f"{prose(random.Random(seed), 20)} snorfwit", 1) for seed in range(8)
    ]
    baseline_model, duplicates_model = (
        train_model(spark, examples + rare_examples + [long_example] * copies)
        for copies in (1, 246)
    )
    texts = pa.array(["you snorfwit", "you grumbling grumber", long_example[0]])
    assert (duplicates_model.scores(texts).to_numpy() >= 0.7).tolist() == [
        True,
        True,
        False,
    ]
    assert duplicates_model.scores(texts) == baseline_model.scores(texts)


def test_learns_thousands_of_predictive_terms(spark):
    # 1,000 synthetic toxic words, each producing six terms.
    rng = random.Random(5)
    insults = ["".join(rng.choices("bcfgjqwxyz", k=8)) for _ in range(1_000)]
    groups = [" ".join(insults[start : start + 10]) for start in range(0, 1_000, 10)]
    toxic = [(f"{prose(rng, 10)} {group}", 1) for group in groups * 5 + groups[:80] * 2]
    model = train_model(spark, toxic + [(prose(rng, 10), 0) for _ in range(3_000)])
    assert model.scores(pa.array(groups)).to_numpy().min() > 0.7


def test_detects_unseen_inflections_at_end_of_long_text(model):
    filler = prose(random.Random(4), 50_000)
    toxic_score, clean_score = model.scores(
        pa.array([f"{filler} GRUMBOID, grumbesque!", filler])
    ).to_pylist()
    assert toxic_score > 0.7 > clean_score


def test_scores_edge_case_rows_and_preserves_clean_rows(spark, model):
    docs = with_conflicting_columns(
        make_documents_df(spark, [*EDGE_CASE_DOCUMENTS, (50, "you grumbling grumber")])
    )
    scores = score_toxicity(docs, model).collect()
    assert len(scores) == len(EDGE_CASE_DOCUMENTS) + 1 and all(
        0 <= row.score <= 1 for row in scores
    )
    assert [row.doc_id for row in scores if row.predicted] == [50]
    assert len({row.score for row in scores if row.doc_id in (1, 2, 3)}) == 1
    assert drop_toxic(docs, model).collect() == docs.collect()[:-1]
    assert score_toxicity(make_documents_df(spark, []), model).count() == 0


# Synthetic texts, including characters whose length or byte encoding changes under case folding.
@deterministic_settings
@given(st.lists(st.none() | st.text() | st.text("grumbleKALO ßİé_1,'\n"), max_size=6))
@example(
    [text for _, text in EDGE_CASE_DOCUMENTS]
    + ["GRUMBLE,grumbling-lo... ?!", "Straße İİİ ﬃﬃ", "?! --"]
)
def test_batch_scores_match_per_text_reference(model, texts):
    assert model.scores(pa.array(texts, pa.string())).to_pylist() == [
        reference_score(model, text) for text in texts
    ]


@pytest.mark.parametrize("plain_texts", [20, 700])
def test_document_frequencies_count_each_distinct_labeled_text_once(spark, plain_texts):
    # Synthetic texts.
    rows = EDGE_CASE_DOCUMENTS + [(4, "Straße İİİ ﬃﬃ under_score"), (10, "?! --")]
    rows += [(100 + i, f"{i} {prose(random.Random(i), 5)}") for i in range(plain_texts)]
    labels = spark.createDataFrame(
        [(doc_id, (doc_id or 0) % 2) for doc_id, _ in rows], "doc_id long, toxic int"
    )
    terms = train_toxicity(make_documents_df(spark, rows), labels).terms
    texts = {text or "" for doc_id, text in rows if doc_id is not None}
    doc_freqs = Counter(slot for text in texts for slot in reference_slot_counts(text))
    assert (
        dict(
            zip(
                terms.slots.tolist(),
                np.rint(terms.shares * len(texts)).tolist(),
                strict=True,
            )
        )
        == doc_freqs
    )


def test_scoring_looks_up_each_slot_once_and_uses_only_matching_weights(
    model, monkeypatch
):
    queried_slots = []
    weight_counts = []
    original_probabilities = FactorizationMachine.probabilities

    def spy_find(keys, query_keys):
        queried_slots.extend(query_keys.tolist())
        return find(keys, query_keys)

    def spy_probabilities(fm, features, values):
        weight_counts.append(len(fm.weights))
        return original_probabilities(fm, features, values)

    monkeypatch.setattr("vanewatch.llm.toxicity.find", spy_find)
    monkeypatch.setattr(FactorizationMachine, "probabilities", spy_probabilities)
    # Synthetic toxic words that share stems.
    text = "grumble, grumble. grumbling grumber grumbish grumboid"
    model.scores(pa.array([text, text]))
    assert queried_slots == sorted(reference_slot_counts(text))
    assert weight_counts == [np.isin(queried_slots, model.terms.slots).sum()]


def test_downsampling_preserves_class_prior(spark):
    model = train_model(
        spark,
        [("the same", int(i < 50)) for i in range(500)],
        TrainingConfig(examples_per_label=20),
    )
    assert model.scores(pa.array(["the same"]))[0].as_py() == pytest.approx(
        0.1, abs=0.02
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([0] * 50, 0.01), ([1] * 50, 0.99)]
)
def test_predicts_base_rate_when_a_class_is_missing(spark, labels, score):
    model = train_model(spark, [("some words", label) for label in labels])
    assert model.scores(pa.array(["some words", ""])).to_pylist() == pytest.approx(
        [score] * 2, abs=0.001
    )


def test_classifies_held_out_sample_documents(spark, sample_dir):
    rows = toxicity_scores(spark, sample_dir).collect()
    assert sorted((row.doc_id,) for row in rows) == sorted(
        read_sample_rows(sample_dir, "documents", "doc_id")
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    labels = dict(read_sample_rows(sample_dir, "labels", "doc_id", "toxic"))
    clean_scores, toxic_scores = (
        np.array(
            [r.score for r in rows if r.held_out and labels.get(r.doc_id) == label]
        )
        for label in (0, 1)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.9
    assert (clean_scores >= 0.7).mean() < 0.02 and (toxic_scores >= 0.7).mean() > 0.6
