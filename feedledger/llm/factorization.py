"""Factorization machine for sparse features (Rendle, 2010). With zero factors it reduces to logistic regression.

Each feature has a linear weight and a latent factor vector. A row's margin is the sum of its feature
weights plus the dot product of the factors of every feature pair, with each term scaled by the
feature values. The pairwise interactions are computed in time linear in the number of features.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedledger.llm.boosted_trees import sigmoid
from feedledger.llm.words import concat_ranges, counts_to_offsets

SPARSE_DDL = "terms array<int>, amounts array<float>"


@dataclass(frozen=True)
class SparseRows:
    """Sparse matrix in CSR format. Row ``i`` is the slice ``bounds[i]:bounds[i + 1]`` of ``columns`` and ``values``."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(
        cls, row_indices: np.ndarray, col_indices: np.ndarray, num_rows: int
    ) -> "SparseRows":
        """Build a count matrix from (row, column) index pairs. Column indices must be below ``2**31``."""
        keys, counts = np.unique(
            row_indices << 31 | col_indices.astype(np.int64), return_counts=True
        )
        return cls(
            np.searchsorted(keys, np.arange(num_rows + 1) << 31),
            (keys & 2**31 - 1).astype(np.int32),
            counts,
        )

    @classmethod
    def from_arrow(cls, table: pa.Table) -> "SparseRows":
        offsets = counts_to_offsets(pc.list_value_length(table["terms"]).to_numpy())
        return cls(
            offsets,
            *(pc.list_flatten(table[name]).to_numpy() for name in ("terms", "amounts"))
        )

    def to_arrow(self) -> dict[str, pa.Array]:
        """Return Arrow list arrays matching the ``SPARSE_DDL`` schema."""
        flat_arrays = {"terms": self.columns, "amounts": self.values.astype(np.float32)}
        return {
            name: pa.ListArray.from_arrays(self.bounds, values)
            for name, values in flat_arrays.items()
        }

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @cached_property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        row_lengths = self.bounds[row_indices + 1] - self.bounds[row_indices]
        entry_indices = concat_ranges(self.bounds[row_indices], row_lengths)
        return SparseRows(
            counts_to_offsets(row_lengths),
            self.columns[entry_indices],
            self.values[entry_indices],
        )

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.owners, entry_values, len(self))


@dataclass(frozen=True)
class TrainingParams:
    """Hyperparameters for training with Adam. ``l1`` and ``l2`` are relative to the loss summed over all rows."""

    factors: int
    l1: float
    l2: float
    batch_rows: int
    steps: int = 300
    learning_rate: float = 0.2


@dataclass(frozen=True)
class FactorizationMachine:
    """A fitted model. ``parameters[0]`` holds the linear weights; each later row holds one latent factor per feature."""

    bias: float
    parameters: np.ndarray

    def probability(self, features: SparseRows) -> np.ndarray:
        return sigmoid(self._margins_and_slopes(features)[0])

    def gradients(self, features: SparseRows, targets: np.ndarray) -> np.ndarray:
        """Return the flattened gradient of the mean logistic loss, with the bias term last."""
        margins, margin_grads = self._margins_and_slopes(features)
        errors = (sigmoid(margins) - targets) / len(features)
        entry_errors = errors[features.owners]
        num_features = self.parameters.shape[1]
        return np.append(
            [
                np.bincount(features.columns, entry_errors * grad, num_features)
                for grad in margin_grads
            ],
            errors.sum(),
        )

    def _margins_and_slopes(
        self, features: SparseRows
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        weights, *factors = self.parameters
        margins = self.bias + features.row_sums(
            weights[features.columns] * features.values
        )
        margin_grads = [features.values]
        for factor in factors:
            products = factor[features.columns] * features.values
            sums = features.row_sums(products)
            margins += (sums**2 - features.row_sums(products**2)) / 2
            margin_grads.append(features.values * (sums[features.owners] - products))
        return margins, margin_grads


def fit_factorization_machine(
    features: SparseRows, targets: np.ndarray, num_features: int, params: TrainingParams
) -> FactorizationMachine:
    """Fit a model to targets in [0, 1]. Training is deterministic given the same rows in the same order."""
    rng = np.random.default_rng(0)
    shape = (1 + params.factors, num_features)
    if not len(features):
        return FactorizationMachine(0.0, np.zeros(shape))
    prior_odds = (targets.sum() + 1) / (len(features) - targets.sum() + 1)
    coefs = np.concatenate(
        [
            np.zeros(num_features),
            rng.normal(0, 0.05, params.factors * num_features),
            [np.log(prior_odds)],
        ]
    )
    penalty_scale = np.append(np.full(len(coefs) - 1, 1 / len(features)), 0)
    first_moment = np.zeros_like(coefs)
    second_moment = np.zeros_like(coefs)

    for step in range(1, params.steps + 1):
        batch_indices = rng.choice(
            len(features), min(params.batch_rows, len(features)), replace=False
        )
        model = FactorizationMachine(coefs[-1], coefs[:-1].reshape(shape))
        grad = (
            model.gradients(features.take(batch_indices), targets[batch_indices])
            + params.l2 * penalty_scale * coefs
        )
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad**2 - second_moment)
        # Adam's epsilon is the gradient one row can contribute, so rare features update more slowly than frequent ones.
        step_size = (
            params.learning_rate
            * (1 - (step - 1) / params.steps)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1 / len(features))
        )
        coefs -= step_size * first_moment / (1 - 0.9**step)
        coefs = np.copysign(
            np.maximum(np.abs(coefs) - step_size * params.l1 * penalty_scale, 0), coefs
        )
    return FactorizationMachine(float(coefs[-1]), coefs[:-1].reshape(shape))
