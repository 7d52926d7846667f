"""Gradient-boosted trees for binary classification with monotonic constraints, stored as flat node arrays."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. ``l2`` regularizes leaf values, and ``min_leaf`` is the minimum rows per leaf."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    bins: int = 64
    l2: float = 1.0
    min_leaf: int = 3


@dataclass(frozen=True)
class TreeEnsemble:
    """All tree nodes as parallel arrays. Leaves point to themselves, so traversal always takes ``depth`` steps."""

    bias: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each row. Traversal is vectorized over rows and trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            goes_left = (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                <= self.threshold[nodes]
            )
            nodes = np.where(goes_left, self.left[nodes], self.right[nodes])
        return sigmoid(self.bias + self.value[nodes].sum(axis=1))


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    monotone_constraints: Sequence[int],
    params: BoostingParams = BoostingParams(),
) -> TreeEnsemble:
    """Fit trees on the logistic loss using histogram-based Newton boosting.

    ``monotone_constraints`` has one entry per feature: 1 makes the probability non-decreasing in it,
    -1 non-increasing, and 0 leaves it unconstrained. Ties between splits are broken by first feature,
    then lowest threshold. With no training rows, the model always predicts 0.5.
    """
    bin_edges = [_compute_bin_edges(column, params.bins) for column in features.T]
    binned = np.stack(
        [
            np.searchsorted(edges, column)
            for edges, column in zip(bin_edges, features.T)
        ],
        axis=1,
    )
    histogram_indices, monotone_constraints = binned + params.bins * np.arange(
        len(bin_edges)
    ), np.asarray(monotone_constraints)
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins = np.full(len(labels), bias)
    nodes = []
    roots = []

    def build_subtree(
        row_indices: np.ndarray, depth: int, lower: float, upper: float
    ) -> int:
        """Build a subtree for the given rows, clipping leaf values to [lower, upper], and return its root index."""
        node_id = len(nodes)
        gradient_stats = (
            residuals[row_indices],
            hessians[row_indices],
            np.ones(len(row_indices)),
        )
        leaf_value = params.learning_rate * np.clip(
            gradient_stats[0].sum() / (gradient_stats[1].sum() + params.l2),
            lower,
            upper,
        )
        nodes.append((0, np.inf, node_id, node_id, leaf_value))
        if depth == params.depth or not (
            split := _find_best_split(
                histogram_indices[row_indices],
                gradient_stats,
                monotone_constraints,
                lower,
                upper,
                params,
            )
        ):
            margins[row_indices] += leaf_value
            return node_id
        feature, split_bin, midpoint = split
        child_bounds = (
            [(lower, midpoint), (midpoint, upper)][:: monotone_constraints[feature]]
            if monotone_constraints[feature]
            else [(lower, upper)] * 2
        )
        goes_left = binned[row_indices, feature] <= split_bin
        children = [
            build_subtree(row_indices[mask], depth + 1, *bounds)
            for mask, bounds in zip((goes_left, ~goes_left), child_bounds)
        ]
        nodes[node_id] = (feature, bin_edges[feature][split_bin], *children, 0.0)
        return node_id

    for _ in range(params.trees):
        probabilities = sigmoid(margins)
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        roots.append(build_subtree(np.arange(len(labels)), 0, -np.inf, np.inf))
    return TreeEnsemble(
        bias, params.depth, np.array(roots), *map(np.array, zip(*nodes))
    )


def _compute_bin_edges(column: np.ndarray, max_bins: int) -> np.ndarray:
    """Return midpoints between adjacent distinct values, at quantiles and in the widest gaps, which quantiles miss."""
    values = np.unique(column)
    gap_indices = np.arange(len(values) - 1)
    if len(gap_indices) >= max_bins:
        widest_gaps = np.argsort(-np.diff(values), kind="stable")[: max_bins // 4]
        gap_indices = np.union1d(
            widest_gaps,
            np.linspace(0, gap_indices[-1], max_bins - 1 - len(widest_gaps)).astype(
                int
            ),
        )
    return (values[gap_indices] + values[gap_indices + 1]) / 2


def _find_best_split(
    histogram_indices: np.ndarray,
    gradient_stats: Sequence[np.ndarray],
    monotone_constraints: np.ndarray,
    lower: float,
    upper: float,
    params: BoostingParams,
) -> tuple[int, int, float] | None:
    """Return the feature, bin and midpoint of the child values for the highest-gain valid split, or None."""
    n_features = histogram_indices.shape[1]
    histograms = [
        np.bincount(
            histogram_indices.ravel(),
            np.repeat(stat, n_features),
            n_features * params.bins,
        )
        for stat in gradient_stats
    ]
    left = np.reshape(histograms, (3, n_features, params.bins)).cumsum(axis=2)
    total = left[:, :, -1:]

    def evaluate_leaf(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        value = np.clip(sums[0] / (sums[1] + params.l2), lower, upper)
        return value, 2 * sums[0] * value - (sums[1] + params.l2) * value**2

    (left_value, left_gain), (right_value, right_gain) = evaluate_leaf(
        left
    ), evaluate_leaf(total - left)
    is_valid = (np.minimum(left, total - left)[2] >= params.min_leaf) & (
        monotone_constraints[:, None] * (right_value - left_value) >= 0
    )
    gains = np.where(is_valid, left_gain + right_gain - evaluate_leaf(total)[1], 0)
    best = np.unravel_index(gains.argmax(), gains.shape)
    return (
        (*best, (left_value[best] + right_value[best]) / 2)
        if gains[best] > 1e-6
        else None
    )
