"""A factorisation machine for binary classification (Rendle, 2010)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from slotwise.llm.arrays import lengths_to_offsets, sigmoid, sum_segments

BATCH_SIZE = 64
LEARNING_RATE = 0.05
REG_PARAM = 1e-4
INIT_SCALE = 0.01
# Adam's decay rates for the first and second moments of the gradient.
DECAY, SQUARE_DECAY = 0.9, 0.999

# One row's distinct feature indices and their values.
SparseRow = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SparseRows:
    """Concatenated sparse rows: row i has ``lengths[i]`` distinct ``features`` with their ``values``."""

    features: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, rows: Sequence[SparseRow]) -> SparseRows:
        features, values = zip(*rows)
        return cls(
            np.concatenate(features),
            np.concatenate(values),
            np.array(list(map(len, features))),
        )


@dataclass(frozen=True)
class FactorisationMachine:
    """The log-odds of a row x are ``bias + sum(w[i] x[i]) + sum(<v[i], v[j]> x[i] x[j] for i < j)``.

    ``weights`` is w, and column i of ``factors`` is v[i].
    """

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def log_odds(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass, summing pairwise interactions in linear time as (square of sum - sum of squares) / 2."""
        offsets = lengths_to_offsets(rows.lengths)
        terms = self.factors.take(rows.features, axis=1) * rows.values
        sums = sum_segments(terms.T, offsets).T
        unary_terms = self.weights[rows.features] * rows.values - 0.5 * np.einsum(
            "fe,fe->e", terms, terms
        )
        return (
            self.bias
            + sum_segments(unary_terms, offsets)
            + 0.5 * (sums**2).sum(axis=0),
            terms,
            sums,
        )

    def gradient(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Return the flattened gradient of the mean logistic loss with respect to the bias, weights and factors."""
        log_odds, terms, sums = self._forward(rows)
        errors = ((sigmoid(log_odds) - labels) / len(labels)).astype(terms.dtype)
        weight_grads = np.repeat(errors, rows.lengths) * rows.values
        factor_grads = weight_grads * (np.repeat(sums, rows.lengths, axis=1) - terms)
        totals = [
            np.bincount(rows.features, grads, len(self.weights))
            for grads in (weight_grads, *factor_grads)
        ]
        return np.concatenate([[errors.sum()], *totals], dtype=terms.dtype)

    @classmethod
    def from_flat(cls, parameters: np.ndarray, n_features: int) -> FactorisationMachine:
        matrix = parameters[1:].reshape(-1, n_features)
        return cls(float(parameters[0]), matrix[0], matrix[1:])

    @classmethod
    def fit(
        cls,
        rows: Sequence[SparseRow],
        labels: np.ndarray,
        n_features: int,
        rank: int,
        n_steps: int,
    ) -> FactorisationMachine:
        """Minimise the L2-regularised logistic loss with mini-batch Adam. Deterministic; copies only each batch's rows."""
        rng = np.random.default_rng(0)
        is_seen = np.zeros(n_features, bool)
        for features, _ in rows:
            is_seen[features] = True
        factors = rng.normal(0, INIT_SCALE, (rank, n_features)) * is_seen
        parameters = np.concatenate(
            [np.zeros(1 + n_features), factors.ravel()], dtype=np.float32
        )
        first_moment, second_moment = np.zeros((2, len(parameters)), np.float32)
        for step in range(1, n_steps + 1):
            batch_indices = rng.integers(len(labels), size=BATCH_SIZE)
            batch = SparseRows.of([rows[index] for index in batch_indices])
            gradient = cls.from_flat(parameters, n_features).gradient(
                batch, labels[batch_indices]
            )
            gradient[1:] += REG_PARAM * parameters[1:]
            first_moment += (1 - DECAY) * (gradient - first_moment)
            second_moment += (1 - SQUARE_DECAY) * (gradient**2 - second_moment)
            step_size = LEARNING_RATE * (1 - step / (n_steps + 1)) / (1 - DECAY**step)
            # The large epsilon keeps rare words from being updated as fast as common features.
            parameters -= (
                step_size
                * first_moment
                / (np.sqrt(second_moment / (1 - SQUARE_DECAY**step)) + 1e-2)
            )
        return cls.from_flat(parameters.astype(np.float64), n_features)
