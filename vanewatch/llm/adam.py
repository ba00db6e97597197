"""The Adam optimiser (Kingma and Ba, ICLR 2015)."""

import numpy as np

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99
_CACHE_BLOCK_SIZE = 24_000


class Adam:
    """Updates named parameter arrays in place, in blocks of rows small enough to stay in the CPU cache."""

    def __init__(self, parameters: dict[str, np.ndarray]):
        self._steps, self._parts = 0, []
        for name, values in parameters.items():
            block_rows = _CACHE_BLOCK_SIZE // max(1, values[:1].size) + 1
            for block in (
                slice(start, start + block_rows)
                for start in range(0, len(values), block_rows)
            ):
                self._parts.append(
                    (
                        name,
                        block,
                        values[block],
                        np.zeros_like(values[block]),
                        np.zeros_like(values[block]),
                    )
                )

    def step(self, gradients: dict[str, np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - _SQUARE_DECAY**self._steps) ** 0.5 / (
            1 - _MEAN_DECAY**self._steps
        )
        for name, block, parameter, first_moment, second_moment in self._parts:
            # The epsilon keeps the moments of unused parameters from decaying into subnormal floats, which are slow.
            gradient = gradients[name][block] + 1e-15
            squared_gradient = np.square(gradient)
            _update_moving_average(first_moment, gradient, 1 - _MEAN_DECAY)
            _update_moving_average(second_moment, squared_gradient, 1 - _SQUARE_DECAY)
            update = np.multiply(first_moment, learning_rate, out=gradient)
            denominator = np.sqrt(second_moment, out=squared_gradient)
            denominator += 1e-8
            update /= denominator
            parameter -= update


class SparseAdam:
    """Updates selected rows of one array in place. `l1_penalty` uses soft thresholding, so it can yield exact zeros."""

    def __init__(self, parameter: np.ndarray):
        self._arrays = parameter, np.zeros_like(parameter), np.zeros_like(parameter)
        self._steps = np.zeros(
            (len(parameter), *[1] * (parameter.ndim - 1)), parameter.dtype
        )

    def step(
        self,
        row_indices: np.ndarray,
        gradient: np.ndarray,
        learning_rate: np.ndarray | float,
        l1_penalty: np.ndarray | float = 0.0,
    ) -> None:
        self._steps[row_indices] = steps = self._steps.take(row_indices, axis=0) + 1
        parameter, first_moment, second_moment = subarrays = [
            array.take(row_indices, axis=0) for array in self._arrays
        ]
        gradient = gradient + 1e-15
        first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
        second_moment += (1 - _SQUARE_DECAY) * (gradient * gradient - second_moment)
        step_sizes = learning_rate / (
            np.sqrt(second_moment / (1 - _SQUARE_DECAY**steps)) + 1e-8
        )
        parameter -= step_sizes * first_moment / (1 - _MEAN_DECAY**steps)
        np.copysign(
            np.maximum(np.abs(parameter) - step_sizes * l1_penalty, 0),
            parameter,
            out=parameter,
        )
        for array, subarray in zip(self._arrays, subarrays, strict=True):
            array[row_indices] = subarray


def _update_moving_average(
    average: np.ndarray, value: np.ndarray, alpha: float
) -> None:
    """Update an exponential moving average in place with weight `alpha`. Overwrites `value` as a scratch buffer."""
    value -= average
    value *= alpha
    average += value
