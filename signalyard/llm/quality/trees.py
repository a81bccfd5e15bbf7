"""Gradient-boosted trees for binary classification with monotonic constraints, stored as flat node arrays."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

_BINS = 64
_L2_PENALTY = 1.0


class _Node(NamedTuple):
    feature: int
    threshold: float
    left: int
    value: float


@dataclass(frozen=True)
class Forest:
    """A tree ensemble with its nodes stored in parallel arrays.

    A row moves to node ``left`` if its ``feature`` is at most ``threshold``, and to ``left + 1`` otherwise. Leaves
    point to themselves, so traversal is vectorised across all rows and trees, one level per step.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int

    @classmethod
    def flatten(cls, trees: Sequence[Sequence[_Node]], depth: int) -> Self:
        """Concatenate trees into a forest, converting per-tree node indices to global ones."""
        sizes = [len(tree) for tree in trees]
        roots = np.cumsum(sizes) - sizes
        feature, threshold, left, value = map(
            np.array, zip(*(node for tree in trees for node in tree))
        )
        return cls(
            feature, threshold, left + np.repeat(roots, sizes), value, roots, depth
        )

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row by summing its leaf values across all trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.left[nodes] + (feature_values > self.threshold[nodes])
        return self.value[nodes].sum(axis=1)

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row."""
        return _sigmoid(self.log_odds(features))


@dataclass(frozen=True)
class Boosting:
    """Trains a forest by Newton boosting on the logistic loss, choosing splits from quantile histograms."""

    trees: int = 60
    depth: int = 3
    learning_rate: float = 0.3
    min_leaf_rows: int = 3

    def fit(
        self, features: np.ndarray, targets: np.ndarray, constraints: Sequence[int]
    ) -> Forest:
        """Fit a forest with per-feature monotonic constraints: 1 (non-decreasing), -1 (non-increasing) or 0 (none).

        The initial prediction is the smoothed positive rate, so an empty training set gives a probability of 0.5.
        """
        base_score = math.log((targets.sum() + 1) / (len(targets) - targets.sum() + 1))
        trees = [[_Node(0, math.inf, 0, base_score)]]
        log_odds = np.full(len(targets), base_score)
        if len(targets):
            bin_edges = np.array([_compute_bin_edges(column) for column in features.T])
            bins = np.column_stack(
                [np.searchsorted(*pair) for pair in zip(bin_edges, features.T)]
            )
            for _ in range(self.trees):
                predicted = _sigmoid(log_odds)
                derivatives = np.array(
                    [
                        predicted - targets,
                        predicted * (1 - predicted),
                        np.ones(len(targets)),
                    ]
                )
                trees.append(
                    self._grow(bins, bin_edges, derivatives, np.array(constraints))
                )
                log_odds += Forest.flatten(trees[-1:], self.depth).log_odds(features)
        return Forest.flatten(trees, self.depth)

    def _grow(
        self,
        bins: np.ndarray,
        bin_edges: np.ndarray,
        derivatives: np.ndarray,
        constraints: np.ndarray,
    ) -> list[_Node]:
        """Grow one tree. A split on a constrained feature bounds both subtrees at the midpoint of the child values."""
        nodes = []
        queue = [(np.arange(len(bins)), 0, -math.inf, math.inf)]
        bin_ids = bins + _BINS * np.arange(len(bin_edges))
        for rows, depth, *bounds in queue:
            value, gain = _compute_leaf_value_and_gain(
                derivatives[:, rows].sum(axis=1), bounds
            )
            nodes.append(_Node(0, math.inf, len(nodes), self.learning_rate * value))
            if depth == self.depth:
                continue
            weights = np.repeat(derivatives[:, rows], len(bin_edges), axis=1)
            histograms = np.array(
                [np.bincount(bin_ids[rows].ravel(), w, bin_edges.size) for w in weights]
            )
            left_sums = histograms.reshape(-1, *bin_edges.shape).cumsum(axis=2)
            right_sums = left_sums[:, :, -1:] - left_sums
            (left_value, left_gain), (right_value, right_gain) = (
                _compute_leaf_value_and_gain(left_sums, bounds),
                _compute_leaf_value_and_gain(right_sums, bounds),
            )
            is_valid = (
                np.minimum(left_sums[2], right_sums[2]) >= self.min_leaf_rows
            ) & (constraints[:, None] * (right_value - left_value) >= 0)
            gains = np.where(is_valid, left_gain + right_gain - gain, 0)
            best = feature, split_bin = np.unravel_index(gains.argmax(), gains.shape)
            if gains[best] > 1e-6:
                nodes[-1] = _Node(feature, bin_edges[best], len(queue), 0.0)
                midpoint = (left_value[best] + right_value[best]) / 2
                goes_left = bins[rows, feature] <= split_bin
                lower = (bounds[0], midpoint)
                upper = (midpoint, bounds[1])
                child_bounds = {
                    1: (lower, upper),
                    -1: (upper, lower),
                    0: (bounds, bounds),
                }[constraints[feature]]
                queue += [
                    (rows[goes_left], depth + 1, *child_bounds[0]),
                    (rows[~goes_left], depth + 1, *child_bounds[1]),
                ]
        return nodes


def _compute_leaf_value_and_gain(
    sums: np.ndarray, bounds: Sequence[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal leaf value within ``bounds`` and its loss reduction, given gradient and Hessian sums."""
    gradient, hessian = sums[0], sums[1] + _L2_PENALTY
    value = np.clip(-gradient / hessian, *bounds)
    return value, -value * (gradient + hessian * value / 2)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the midpoints between quantiles, so split thresholds leave a margin to the samples on both sides."""
    quantiles = np.unique(
        np.quantile(values, np.linspace(0, 1, _BINS), method="nearest")
    )
    return np.pad(
        (quantiles[1:] + quantiles[:-1]) / 2,
        (0, _BINS + 1 - len(quantiles)),
        constant_values=math.inf,
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
