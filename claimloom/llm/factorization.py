"""A factorisation machine for binary classification (Rendle, 2010).

Each feature has a linear weight and a latent vector, and pairwise interactions are dot products of the latent
vectors. The sum over all pairs equals half of (the square of the sum minus the sum of the squares), so scoring and
training are linear in the number of non-zero features per row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np


class SparseFeatures(NamedTuple):
    """A sparse feature vector: unique feature indices and their values."""

    index: np.ndarray
    value: np.ndarray


@dataclass
class FactorizationMachine:
    """A binary classifier. Each row of `parameters` holds a feature's linear weight followed by its latent vector."""

    bias: float
    parameters: np.ndarray

    def probability(self, row: SparseFeatures) -> float:
        """Return the predicted probability that the row belongs to class 1."""
        return _sigmoid(self._logit(self.parameters[row.index] * row.value[:, None])[0])

    @classmethod
    def fit(
        cls,
        rows: Sequence[SparseFeatures],
        labels: Sequence[int],
        learning_rates: np.ndarray,
        rank: int = 8,
        steps: int = 30_000,
        l2_penalty: float = 1e-3,
        seed: int = 0,
    ) -> Self:
        """Minimise log loss with AdaGrad, one row per step, using per-feature `learning_rates`.

        If either class is missing from `labels`, training is skipped and the model predicts the smoothed class 1 prior.
        """
        n_positive = sum(labels)
        bias = float(np.log((n_positive + 1) / (len(labels) - n_positive + 1)))
        model = cls(bias, np.zeros((len(learning_rates), 1 + rank), np.float32))
        if n_positive in (0, len(labels)):
            return model
        rng = np.random.default_rng(seed)
        model.parameters[:, 1:] = rng.normal(0, 0.01, (len(learning_rates), rank))
        sum_squared_grads = np.full_like(model.parameters, 0.1)
        for row_index in np.resize(rng.permutation(len(rows)), max(steps, len(rows))):
            indices = rows[row_index].index
            values = rows[row_index].value[:, None]
            active_params = model.parameters[indices]
            terms = active_params * values
            logit, sums = model._logit(terms)
            term_grads = sums - terms
            term_grads[:, 0] = 1
            gradient = (
                _sigmoid(logit) - labels[row_index]
            ) * values * term_grads + l2_penalty * active_params
            sum_squared_grads[indices] = accumulator = (
                sum_squared_grads[indices] + gradient**2
            )
            model.parameters[indices] = active_params - learning_rates[
                indices, None
            ] * gradient / np.sqrt(accumulator)
        return model

    def _logit(self, terms: np.ndarray) -> tuple[float, np.ndarray]:
        sums = np.einsum("ij->j", terms)
        factors = terms[:, 1:]
        return (
            float(
                self.bias
                + sums[0]
                + (sums[1:] @ sums[1:] - np.einsum("ij,ij", factors, factors)) / 2
            ),
            sums,
        )


def _sigmoid(logit: float) -> float:
    return float(np.exp(-np.logaddexp(0, -logit)))
