"""Maximal scoring segments of a sequence and their statistical significance."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tenderflow.llm.fitting import minimize


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return (first index, last index, sum) for every maximal scoring segment, in linear time.

    Implements the Ruzzo-Tompa algorithm (1999). Each stack entry points to the nearest earlier
    segment with a lower starting prefix sum, so searches never rescan the same segments.
    """
    positive = np.flatnonzero(scores > 0)
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    stack = []
    for last, low, high in zip(
        positive, prefix_sums[positive], prefix_sums[positive + 1]
    ):
        first, prev_index = last, len(stack) - 1
        while prev_index >= 0:
            prev_first, _, prev_low, prev_high, back_pointer = stack[prev_index]
            if prev_low < low:
                if prev_high >= high:
                    break
                first, low = prev_first, prev_low
                del stack[prev_index:]
            prev_index = back_pointer
        stack.append((first, last, low, high, prev_index))
    return [
        (int(first), int(last), float(high - low))
        for first, last, low, high, _ in stack
    ]


@dataclass(frozen=True)
class ExtremeValues:
    """Gumbel distribution of maximal segment scores (Karlin and Altschul, 1990).

    Background text of n words is expected to have ``n * exp(log_rate - decay * s)`` segments
    scoring above s.
    """

    log_rate: float = -8.0
    decay: float = 1.0

    def surprise(self, score: float, length: int) -> float:
        """Return the negative log E-value (expected number of chance segments above ``score``)."""
        return self.decay * score - self.log_rate - np.log(length)

    @classmethod
    def fit(
        cls, max_scores: Sequence[float], lengths: Sequence[int]
    ) -> "ExtremeValues":
        """Fit to the maximum segment score of each background text (0 if it has no segments).

        A weak prior regularizes the estimate towards the defaults. True log-odds scores would
        have a decay of 1.
        """
        max_scores, lengths = np.asarray(max_scores, float), np.asarray(lengths, float)
        n_observed = np.count_nonzero(max_scores)
        prior_mean = np.array([cls.log_rate, np.log(cls.decay)])
        precision = np.array([0.25, 4.0])

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            scaled = np.exp(params[1]) * max_scores
            e_values = lengths * np.exp(params[0] - scaled)
            prior_grad = precision * (params - prior_mean)
            loss = (
                e_values.sum()
                + scaled.sum()
                - n_observed * params.sum()
                + prior_grad @ (params - prior_mean) / 2
            )
            return (
                loss,
                np.array([e_values.sum(), scaled @ (1 - e_values)])
                - n_observed
                + prior_grad,
            )

        log_rate, log_decay = minimize(objective, prior_mean, tolerance=1e-10)
        return cls(float(log_rate), float(np.exp(log_decay)))
