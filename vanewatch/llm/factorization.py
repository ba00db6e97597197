"""A second-order factorization machine for sparse rows (Rendle, ICDM 2010), trained with logistic loss.

The logit is `bias + sum_i w_i x_i + sum_{i<j} <v_i, v_j> x_i x_j`. The interaction term equals half of "square of the
sum minus sum of the squares", so it can be computed in time linear in the number of entries in a row.
"""

from dataclasses import dataclass

import numpy as np

from vanewatch.llm.adam import SparseAdam
from vanewatch.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)

# Most features stay at zero and affect no prediction, so inactive features are only re-evaluated once every N steps.
_WARMUP_STEPS = 8


@dataclass(frozen=True)
class FitConfig:
    """Training hyperparameters. Penalties apply per dataset, not per row, so their effect shrinks with more rows.

    Each step masks a `dropout` fraction of the entries, so co-occurring features also learn to predict independently.

    Features far outnumber rows and could overfit, so each parameter has an additional L1 penalty of `noise_penalty`
    times its feature's gradient noise. For a linear weight, this penalty is scaled by `FeatureStats.doubt`. For factors
    it is halved at a norm of `clear_factor` and decays beyond that, regardless of `doubt`, since a feature may matter
    only in interactions. The factor learning rate is halved for a feature that occurs in `confident_rows` rows, and is
    lower for rarer ones. Factor gradients are damped for rows with more than `long_row` entries to avoid overshooting.
    """

    factors: int = 8
    steps: int = 600
    batch_rows: int = 512
    learning_rate: float = 0.1
    dropout: float = 0.4
    l1_penalty: float = 0.01
    l2_penalty: float = 0.02
    factor_penalty: float = 2.0
    noise_penalty: float = 3.0
    clear_factor: float = 0.1
    confident_rows: int = 50
    long_row: int = 200


@dataclass(frozen=True)
class FeatureStats:
    """Per-feature statistics: the number of `rows` containing the feature, its gradient `noise` under random labels,
    and `doubt`, the uncertainty (from 0 to 1) that it is predictive on its own.
    """

    rows: np.ndarray
    noise: np.ndarray
    doubt: np.ndarray


@dataclass(frozen=True)
class FactorizationMachine:
    """A model over sparse rows, each given as feature indices and a parallel array of values."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def __reduce__(self) -> tuple:
        """Serialise only the non-zero factor vectors."""
        paired = np.flatnonzero(self.factors.any(axis=1))
        return _unpack_model, (self.bias, self.weights, paired, self.factors[paired])

    def probabilities(self, features: Ragged, values: np.ndarray) -> np.ndarray:
        return self._forward(features, values)[0]

    def gradients(
        self,
        features: Ragged,
        values: np.ndarray,
        labels: np.ndarray,
        sample_weight: np.ndarray,
        damping: np.ndarray | float = 1.0,
    ) -> dict:
        """Return the gradients of the weighted logistic loss, summed over rows. `damping` applies to factors only."""
        predicted, factor_sums = self._forward(features, values)
        errors = ((predicted - labels) * sample_weight).astype(self.weights.dtype)
        lengths = features.lengths

        def sum_by_feature(per_row: np.ndarray, per_entry: np.ndarray) -> np.ndarray:
            totals = np.zeros_like(self.weights)
            np.add.at(totals, features.values, np.repeat(per_row, lengths) * per_entry)
            return totals

        factor_grads = np.stack(
            [
                sum_by_feature(errors * damping * column, values)
                for column in factor_sums.T
            ]
        ).T
        paired = np.flatnonzero(_squared_norms(self.factors) > 0)
        factor_grads[paired] -= (
            sum_by_feature(errors, values * values)[paired, None] * self.factors[paired]
        )
        return {
            "bias": errors.sum(keepdims=True),
            "weights": sum_by_feature(errors, values),
            "factors": factor_grads,
        }

    def of(self, features: np.ndarray) -> "FactorizationMachine":
        """Return the submodel for the given features, reindexed in the given order."""
        return FactorizationMachine(
            self.bias, self.weights[features], self.factors.take(features, axis=0)
        )

    def in_use(self) -> np.ndarray:
        """Return a mask of the features with any non-zero parameter. The others do not affect predictions."""
        return (self.weights != 0) | (_squared_norms(self.factors) > 0)

    def _forward(
        self, features: Ragged, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        squares = _squared_norms(self.factors).take(features.values) * values * values
        unary_terms = self.weights.take(features.values) * values - 0.5 * squares
        # Skip zero factor vectors: they are the majority and add nothing to the sum.
        paired = features.where(squares > 0)
        factor_sums = paired.with_values(
            self.factors.take(paired.values, axis=0) * values[squares > 0][:, None]
        ).sums()
        logits = (
            self.bias
            + features.with_values(unary_terms).sums()
            + 0.5 * _squared_norms(factor_sums)
        )
        return np.exp(-np.logaddexp(0, -logits)), factor_sums


def make_prior_model(
    positives: float, negatives: float, config: FitConfig
) -> FactorizationMachine:
    """Return a bias-only model that predicts the smoothed positive rate, or 0.5 if there are no examples."""
    bias = np.log([(positives + 0.5) / (negatives + 0.5)])
    return FactorizationMachine(bias, np.zeros(0), np.zeros((0, config.factors)))


def fit(
    features: Ragged,
    values: np.ndarray,
    labels: np.ndarray,
    sample_weight: np.ndarray,
    stats: FeatureStats,
    config: FitConfig,
) -> FactorizationMachine:
    """Train deterministically on all features with mini-batch Adam. A step's cost scales with its batch's entries."""
    rng = np.random.default_rng(0)
    n_rows = len(labels)
    n_features = len(stats.rows)
    prior = make_prior_model(
        sample_weight @ labels, sample_weight @ (1 - labels), config
    )
    lr_scale = (stats.rows / (stats.rows + config.confident_rows)).astype(np.float32)[
        :, None
    ]
    # Only some factors need random initialisation: those at zero get their gradient from co-occurring features.
    is_active = rng.random(n_features) < lr_scale[:, 0]
    factors = np.zeros((n_features, config.factors), np.float32)
    factors[is_active] = lr_scale[is_active] * rng.normal(
        0, 0.01, (is_active.sum(), config.factors)
    )
    model = FactorizationMachine(prior.bias, np.zeros(n_features, np.float32), factors)
    bias_opt, weight_opt, factor_opt = map(
        SparseAdam, (model.bias, model.weights, model.factors)
    )
    damping = (config.long_row / np.maximum(config.long_row, features.lengths)).astype(
        np.float32
    )
    scratch = np.empty(n_features, np.int32)

    for step in range(config.steps if n_rows else 0):
        batch = rng.choice(n_rows, min(n_rows, config.batch_rows), replace=False)
        entries = _entry_indices(features, batch)
        batch_frac = len(batch) / n_rows
        keep_prob = 1 - config.dropout
        if step % _WARMUP_STEPS:
            entries = entries.where(
                is_active.take(features.values.take(entries.values))
            )
        entries = entries.where(rng.random(len(entries.values), np.float32) < keep_prob)
        used, inverse, counts = _fast_unique(
            features.values.take(entries.values), scratch
        )
        submodel = model.of(used)
        batch_features = entries.with_values(inverse)
        batch_values = values.take(entries.values) / keep_prob
        grads = submodel.gradients(
            batch_features,
            batch_values,
            labels[batch],
            sample_weight[batch] / batch_frac,
            damping[batch],
        )

        # Spread each feature's regularisation across the rows that contain it.
        reg_scale = (counts / stats.rows[used] / (batch_frac * keep_prob)).astype(
            np.float32
        )
        progress = step / config.steps
        lr = config.learning_rate * (1 - progress)
        noise = config.noise_penalty * stats.noise[used]
        grads["weights"] += config.l2_penalty * reg_scale * submodel.weights
        bias_opt.step(np.arange(1), grads["bias"], lr)
        weight_opt.step(
            used,
            grads["weights"],
            lr,
            reg_scale * (config.l1_penalty + noise * stats.doubt[used]),
        )

        # Factors near zero have very small gradients, so ramp up their penalty gradually, fastest for rare features.
        squares = _squared_norms(submodel.factors)
        ramp = np.minimum(1, progress / lr_scale[used, 0])
        penalty = ramp * reg_scale * noise / (1 + squares / config.clear_factor**2)
        # Zero factors stay at zero until their gradient norm exceeds the penalty.
        to_update = np.flatnonzero(
            (squares > 0) | (_squared_norms(grads["factors"]) > penalty**2)
        )
        factor_grads = (
            grads["factors"][to_update]
            + config.factor_penalty
            * reg_scale[to_update, None]
            * submodel.factors[to_update]
        )
        # A factor interacts with every other entry in its row, so it uses a lower learning rate.
        factor_opt.step(
            used[to_update],
            factor_grads,
            lr / 5 * lr_scale[used[to_update]],
            penalty[to_update, None],
        )
        is_active[used] = model.of(used).in_use() | (stats.doubt[used] == 0)
    _apply_unpenalised_step(model, features, values, labels, sample_weight, config)
    return model


def _apply_unpenalised_step(
    model: FactorizationMachine,
    features: Ragged,
    values: np.ndarray,
    labels: np.ndarray,
    sample_weight: np.ndarray,
    config: FitConfig,
) -> None:
    """Apply a final full-batch step without the L1 penalty, which would otherwise leave most weights at zero.

    The gradient is divided by an upper bound on the curvature, so the loss decreases even though all weights are
    updated at once.
    """
    gradient = config.l2_penalty * model.weights
    curvature = np.full_like(model.weights, config.l2_penalty)
    scratch = np.empty(len(gradient), np.int32)
    for batch in np.array_split(
        np.arange(len(labels)), len(labels) // config.batch_rows + 1
    ):
        entries = _entry_indices(features, batch)
        used, inverse, _ = _fast_unique(features.values[entries.values], scratch)
        row_idx = entries.row_numbers()
        batch_values = values[entries.values]
        errors = (
            model.of(used).probabilities(entries.with_values(inverse), batch_values)
            - labels[batch]
        ) * sample_weight[batch]
        bounds = entries.with_values(batch_values).sums() * sample_weight[batch] / 4
        gradient[used] += np.bincount(inverse, errors[row_idx] * batch_values)
        curvature[used] += np.bincount(inverse, bounds[row_idx] * batch_values)
    model.weights[:] -= gradient / curvature


def _unpack_model(
    bias: np.ndarray, weights: np.ndarray, paired: np.ndarray, factors: np.ndarray
) -> FactorizationMachine:
    model = FactorizationMachine(
        bias, weights, np.zeros((len(weights), factors.shape[1]), factors.dtype)
    )
    model.factors[paired] = factors
    return model


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _entry_indices(features: Ragged, rows: np.ndarray) -> Ragged:
    """Return the indices of the given rows' entries in the flat values array."""
    lengths = features.lengths[rows]
    return Ragged(
        concat_ranges(features.offsets[rows], lengths), lengths_to_offsets(lengths)
    )


def _fast_unique(
    indices: np.ndarray, scratch: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return unique values, inverse and counts like `np.unique`, using `scratch` as a lookup table for speed."""
    sorted_indices = np.sort(indices)
    starts = np.flatnonzero(run_start_mask(sorted_indices))
    distinct = sorted_indices[starts].astype(np.intp)
    scratch[distinct] = np.arange(len(distinct))
    return (
        distinct,
        scratch.take(indices).astype(np.intp),
        np.diff(starts, append=len(indices)),
    )
