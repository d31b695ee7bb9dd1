"""The Adam optimizer (Kingma and Ba, 2015), for small models trained in NumPy."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


class Adam:
    """Updates a fixed list of parameter arrays in place from their gradients."""

    def __init__(self, parameters: Sequence[np.ndarray]) -> None:
        self._moments = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], rate: float) -> None:
        self._steps += 1
        bias_corrected_rate = (
            rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for (param, first_moment, second_moment), gradient in zip(
            self._moments, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= (
                bias_corrected_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
