import math
import random
import tracemalloc
import zlib

import numpy as np
import pytest
from tests.llm.corpora import prose
from vanewatch.llm.adam import Adam
from vanewatch.llm.attention import Architecture, Network
from vanewatch.llm.ragged import Ragged

VOCAB_SIZE = 9
NETWORK = Network(
    np.arange(VOCAB_SIZE, 0, -1) / 45,
    Architecture(width=6, head_width=3, inner_width=5, stride=4, overlap=2, classes=3),
)


@pytest.fixture
def weights():
    rng = np.random.default_rng(1)
    return {
        name: rng.normal(0, 0.5, values.shape)
        for name, values in NETWORK.initial_weights().items()
    }


def total_log_probability(weights, *sequences):
    return NETWORK.log_probabilities(
        weights, NETWORK.windows(Ragged.from_lists(sequences), boundary=0)
    ).sum()


def test_windows_score_each_token_once_with_preceding_context():
    windows = NETWORK.windows(Ragged.from_lists([[1, 2, 3, 4, 5, 6], [7]]), boundary=0)
    assert windows.symbols.tolist() == [
        [0, 0, 0, 1, 2, 3, 4],
        [2, 3, 4, 5, 6, 0, 0],
        [0, 0, 0, 7, 0, 0, 0],
    ]
    assert (windows.scored.tolist(), windows.text.tolist()) == ([4, 2, 1], [0, 0, 1])


@pytest.mark.parametrize("length", range(1, 10))
def test_next_token_probabilities_sum_to_one(weights, length):
    """Fails if a position attends to future tokens, or is not scored exactly once."""
    prefix = [3, 1, 4, 1, 5, 8, 2, 6, 5][:length]
    extended_log_probs = [
        total_log_probability(weights, [*prefix, token]) for token in range(VOCAB_SIZE)
    ]
    assert np.logaddexp.reduce(extended_log_probs) == pytest.approx(
        total_log_probability(weights, prefix)
    )


def test_gradients_match_finite_differences(weights):
    sequences = [3, 1, 4, 1, 5, 8, 2, 6, 0], [7, 0]
    gradients = NETWORK.gradients(
        weights, NETWORK.windows(Ragged.from_lists(sequences), boundary=0)
    )
    for name, values in weights.items():
        for index in np.ndindex(values.shape):
            baseline = total_log_probability(weights, *sequences)
            values[index] += 1e-7
            assert (
                baseline - total_log_probability(weights, *sequences)
            ) / 1e-7 == pytest.approx(gradients[name][index], abs=1e-3)


def test_training_step_skips_projection_of_tokens_not_in_batch(weights):
    windows = NETWORK.windows(Ragged.from_lists([[3, 1, 4, 1, 8, 0]]), boundary=0)
    expected = NETWORK.gradients(weights, windows)
    # Set the unused embeddings to infinity so that a matrix product involving them raises an error.
    weights["embedding"][[2, 5, 6, 7]] = np.inf
    with np.errstate(invalid="raise"):
        np.testing.assert_equal(NETWORK.gradients(weights, windows), expected)


@pytest.mark.parametrize(
    "spread", [0.1, 2.0], ids=["mild_logits", "logits_beyond_their_bounds"]
)
def test_batch_gradients_equal_sum_of_window_gradients(spread):
    """Covers a singleton class (the first token) and classes whose logits span multiple chunks (the last ones)."""
    rng = np.random.default_rng(2)
    frequencies = 1 / np.arange(1, 2_001) ** 2
    network = Network(frequencies / frequencies.sum(), Architecture())
    weights = {
        name: rng.normal(0, spread, values.shape)
        for name, values in network.initial_weights().items()
    }
    sequences = [[*rng.integers(0, 2_000, length), 0] for length in range(0, 120, 6)]
    windows = network.windows(Ragged.from_lists(sequences), boundary=0)
    batch_grads = network.gradients(weights, windows)
    window_grads = [
        network.gradients(weights, windows[i : i + 1]) for i in range(len(windows))
    ]
    for name in weights:
        np.testing.assert_allclose(
            batch_grads[name],
            sum(grads[name] for grads in window_grads),
            atol=1e-7,
            equal_nan=False,
        )
    assert not batch_grads["member"][0].any() and not batch_grads["member_bias"][0]


def test_adam_matches_reference_update_without_copying_full_parameter():
    gradients = np.random.default_rng(3).normal(size=(3, 10_001, 32))
    parameter = np.zeros(gradients.shape[1:])
    expected = 0
    first_moment = 0
    second_moment = 0
    optimiser = Adam({"table": parameter})
    tracemalloc.start()
    for gradient in gradients:
        optimiser.step({"table": gradient}, 0.1)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    for step, gradient in enumerate(gradients, 1):
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        expected -= (
            0.1
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
            * first_moment
            / (np.sqrt(second_moment) + 1e-8)
        )
    np.testing.assert_allclose(parameter, expected, atol=1e-9)
    assert peak_bytes < parameter.nbytes
