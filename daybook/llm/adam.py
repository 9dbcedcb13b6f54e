"""The Adam optimiser (Kingma and Ba, 2015)."""

from collections.abc import Callable

import numpy as np

LayerWeights = dict[str, np.ndarray]

_MOMENTUM, _SCALE_MOMENTUM = 0.9, 0.99


def optimise_with_adam(
    initial_weights: LayerWeights,
    gradient_fn: Callable[[LayerWeights], LayerWeights],
    num_steps: int,
    initial_lr: float,
) -> LayerWeights:
    """Return the weights after ``num_steps`` Adam updates, decaying the learning rate linearly to zero."""
    layers = {name: weights.copy() for name, weights in initial_weights.items()}
    first_moments = dict.fromkeys(layers, 0.0)
    second_moments = dict.fromkeys(layers, 0.0)
    for step in range(1, num_steps + 1):
        step_size = (
            initial_lr
            * (1 - step / num_steps)
            * (1 - _SCALE_MOMENTUM**step) ** 0.5
            / (1 - _MOMENTUM**step)
        )
        for name, gradient in gradient_fn(layers).items():
            first_moments[name] = (
                _MOMENTUM * first_moments[name] + (1 - _MOMENTUM) * gradient
            )
            second_moments[name] = (
                _SCALE_MOMENTUM * second_moments[name]
                + (1 - _SCALE_MOMENTUM) * gradient**2
            )
            layers[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return layers
