"""A factorisation machine for binary classification. See Rendle, "Factorization Machines" (2010)."""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from rowgate.llm.arrays import counts_to_offsets, parent_indices, concat_ranges

_MIN_STEPS, _BATCH_ROWS = 600, 32
_LINEAR_RATE, _FACTOR_RATE = 0.1, 0.01
_LINEAR_DECAY, _FACTOR_DECAY = 1e-3, 1e-2
_INIT_SCALE = 0.01


class SparseRows(NamedTuple):
    """Flattened feature indices and values, with the number of entries (at least one) per row."""

    features: np.ndarray
    values: np.ndarray
    counts: np.ndarray

    def take(self, indices: np.ndarray) -> "SparseRows":
        """Return the rows at `indices`."""
        entry_idx = concat_ranges(
            counts_to_offsets(self.counts)[indices], self.counts[indices]
        )
        return SparseRows(
            self.features[entry_idx], self.values[entry_idx], self.counts[indices]
        )


@dataclass(frozen=True)
class FactorisationMachine:
    """A linear weight and a latent vector per feature. Interactions are the vectors' dot products."""

    linear: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        n_features: int,
        rank: int,
        seed: int = 0,
    ) -> "FactorisationMachine":
        """Minimise the logistic loss with mini-batch AdaGrad, shuffling the rows each epoch.

        Smaller datasets train for more epochs. With no rows, the model always predicts 0.5.
        """
        if not len(labels):
            return cls(
                np.zeros(n_features, np.float32),
                np.zeros((rank, n_features), np.float32),
            )
        rng = np.random.default_rng(seed)
        factors = rng.normal(0, _INIT_SCALE, (rank, n_features)).astype(np.float32)
        model = cls(np.zeros(n_features, np.float32), factors)
        sum_sq_grads = np.full((rank + 1, n_features), 1e-4, np.float32)
        n_batches = math.ceil(len(labels) / _BATCH_ROWS)
        for _ in range(math.ceil(_MIN_STEPS / n_batches)):
            for batch in np.array_split(rng.permutation(len(labels)), n_batches):
                model._descend(rows.take(batch), labels[batch], sum_sq_grads)
        return model

    def log_odds(self, rows: SparseRows) -> np.ndarray:
        """Return the log odds of class 1 for each row.

        Pairwise interactions are computed in linear time as (square of sum - sum of squares) / 2.
        """
        return self._forward(rows)[0]

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the probability of class 1 for each row."""
        return _sigmoid(self.log_odds(rows).astype(np.float64))

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts = counts_to_offsets(rows.counts)[:-1]
        terms = self.factors.take(rows.features, axis=1) * rows.values
        sums = np.add.reduceat(terms, starts, axis=1)
        unary_terms = (
            self.linear[rows.features] * rows.values - np.square(terms).sum(axis=0) / 2
        )
        return (
            np.add.reduceat(unary_terms, starts) + np.square(sums).sum(axis=0) / 2,
            sums,
            terms,
        )

    def _descend(
        self, rows: SparseRows, labels: np.ndarray, sum_sq_grads: np.ndarray
    ) -> None:
        log_odds, sums, terms = self._forward(rows)
        row_idx = parent_indices(rows.counts)
        linear_grads = (
            (_sigmoid(log_odds) - labels)[row_idx] * rows.values / len(labels)
        )
        active_features, inverse_idx = np.unique(rows.features, return_inverse=True)
        updates = [(self.linear, linear_grads, _LINEAR_RATE, _LINEAR_DECAY)] + [
            (
                factor,
                linear_grads * (total[row_idx] - term),
                _FACTOR_RATE,
                _FACTOR_DECAY,
            )
            for factor, total, term in zip(self.factors, sums, terms, strict=True)
        ]
        for sum_sq, (params, entry_grads, rate, decay) in zip(
            sum_sq_grads, updates, strict=True
        ):
            gradient = (
                np.bincount(inverse_idx, entry_grads) + decay * params[active_features]
            )
            sum_sq[active_features] += gradient**2
            params[active_features] -= (
                rate * gradient / np.sqrt(sum_sq[active_features])
            )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
