"""A factorisation machine for binary classification over sparse features (Rendle, 2010).

Each pairwise feature interaction is the dot product of two latent vectors. The sum over all pairs equals half the
difference between the squared sum and the sum of squares, so scoring a row is linear in its number of features.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from breachlake.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges


class SparseRows(NamedTuple):
    """A sparse matrix in CSR layout: each row's feature indices and their corresponding values."""

    features: RaggedArray
    values: np.ndarray

    def take(self, row_idx: np.ndarray) -> SparseRows:
        starts = self.features.offsets[row_idx]
        lengths = self.features.offsets[row_idx + 1] - starts
        entry_idx = concat_ranges(starts, lengths)
        return SparseRows(
            RaggedArray(self.features.values[entry_idx], lengths_to_offsets(lengths)),
            self.values[entry_idx],
        )


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for mini-batch AdaGrad on the logistic loss.

    Small datasets are trained for extra epochs to reach at least ``min_steps`` updates.
    """

    rank: int = 8
    passes: int = 3
    min_steps: int = 150
    batch_rows: int = 64
    learning_rate: float = 0.15
    factor_learning_rate: float = 0.02
    decay: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class FactorisationMachine:
    """A model with a linear weight and a row of ``factors`` per feature. A constant feature serves as the intercept."""

    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        num_features: int,
        config: TrainingConfig,
    ) -> FactorisationMachine:
        """Train a model, deterministically for the same rows in the same order. Unseen features get zero parameters."""
        rng = np.random.default_rng(config.seed)
        params = np.zeros((num_features, 1 + config.rank), np.float32)
        seen_features = np.flatnonzero(np.bincount(rows.features.values))
        params[seen_features, 1:] = rng.normal(
            0, 0.01, (len(seen_features), config.rank)
        )
        # Initialise the AdaGrad accumulator to one so that a rare feature doesn't take a full step on a single row.
        sq_grad_sums = np.ones_like(params)
        learning_rates = np.float32(
            [config.learning_rate] + [config.factor_learning_rate] * config.rank
        )
        num_batches = math.ceil(len(labels) / config.batch_rows)
        for _ in range(
            max(config.passes, math.ceil(config.min_steps / num_batches))
            if num_batches
            else 0
        ):
            for row_idx in np.array_split(rng.permutation(len(labels)), num_batches):
                batch = rows.take(row_idx)
                active_features, local_idx = np.unique(
                    batch.features.values, return_inverse=True
                )
                active_params = params[active_features]
                reindexed_batch = SparseRows(
                    RaggedArray(local_idx, batch.features.offsets), batch.values
                )
                gradient = (
                    cls(active_params[:, 0], active_params[:, 1:]).gradient(
                        reindexed_batch, labels[row_idx]
                    )
                    + config.decay * active_params
                )
                sq_grad_sums[active_features] = updated_sums = (
                    sq_grad_sums[active_features] + gradient**2
                )
                params[active_features] = (
                    active_params - learning_rates * gradient / np.sqrt(updated_sums)
                )
        return cls(params[:, 0].copy(), params[:, 1:].copy())

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def gradient(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the summed loss with respect to each feature's weight and factors."""
        probabilities, scaled_factors, factor_sums = self._forward(rows)
        row_idx = rows.features.rows
        weight_grads = (probabilities - labels)[row_idx] * rows.values
        grad_terms = [
            weight_grads,
            *(weight_grads * (factor_sums[row_idx] - scaled_factors).T),
        ]
        return np.column_stack(
            [
                np.bincount(rows.features.values, term, len(self.weights))
                for term in grad_terms
            ]
        )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        features, values = rows
        scaled_factors = self.factors.take(features.values, axis=0) * values[:, None]
        factor_sums = features.sums(scaled_factors)
        feature_terms = (
            self.weights.take(features.values) * values
            - np.einsum("ij,ij->i", scaled_factors, scaled_factors) / 2
        )
        logits = features.sums(feature_terms) + np.square(factor_sums).sum(axis=1) / 2
        return (1 + np.tanh(logits / 2)) / 2, scaled_factors, factor_sums
