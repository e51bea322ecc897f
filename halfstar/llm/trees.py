"""Gradient-boosted trees for binary classification (Friedman, 2001; Chen and Guestrin, 2016)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

N_BINS = 64


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def prior_margin(labels: np.ndarray) -> float:
    """Return the log odds of label 1, smoothed to stay finite for empty or single-class input."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))


@dataclass(frozen=True)
class BoostingParams:
    """Gradient boosting hyperparameters.

    `feature_share` is the fraction of features sampled per tree, and `penalty` is the L2
    regularisation on leaf values.
    """

    n_trees: int = 60
    depth: int = 4
    rate: float = 0.2
    penalty: float = 1.0
    min_leaf_rows: int = 4
    feature_share: float = 1.0
    seed: int = 1


class Test(NamedTuple):
    """A split condition: `feature > threshold` if `above`, else `feature <= threshold`."""

    feature: int
    above: bool
    threshold: float


@dataclass(frozen=True)
class Forest:
    """A tree ensemble stored as flat arrays indexed by node. A leaf's children point to itself."""

    base: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def margins(self, matrix: np.ndarray) -> np.ndarray:
        """Predict each row's log odds, level by level, vectorised over all rows and trees."""
        nodes = np.tile(self.roots, (len(matrix), 1))
        for _ in range(self.depth):
            is_above = (
                np.take_along_axis(matrix, self.feature[nodes], 1)
                > self.threshold[nodes]
            )
            nodes = np.where(is_above, self.right[nodes], self.left[nodes])
        return self.base + self.value[nodes].sum(axis=1)

    def margin_sql(self, feature_exprs: Sequence[str]) -> str:
        """Build the SQL equivalent of `margins` from one SQL expression per feature."""

        def subtree_sql(node: int) -> str:
            if self.left[node] == node:
                return f"{self.value[node]}D"
            condition = f"{feature_exprs[self.feature[node]]} > {self.threshold[node]}D"
            return f"if({condition}, {subtree_sql(self.right[node])}, {subtree_sql(self.left[node])})"

        trees_sql = ", ".join(map(subtree_sql, self.roots))
        return f"aggregate(array({trees_sql}), {self.base}D, (total, leaf) -> total + leaf)"

    def paths(self) -> Iterator[tuple[Test, ...]]:
        """Yield the split conditions on the path to each non-root node."""
        stack = [(root, ()) for root in self.roots]
        while stack:
            node, path = stack.pop()
            if self.left[node] == node:
                continue
            for is_above, child in ((False, self.left[node]), (True, self.right[node])):
                child_path = (
                    *path,
                    Test(
                        int(self.feature[node]), is_above, float(self.threshold[node])
                    ),
                )
                stack.append((child, child_path))
                yield child_path


def fit_forest(
    matrix: np.ndarray,
    labels: np.ndarray,
    settings: BoostingParams = BoostingParams(),
    monotone_constraints: Sequence[int] | None = None,
) -> Forest:
    """Fit gradient-boosted trees with logistic loss and histogram-based split finding.

    `monotone_constraints` has one entry per feature: 1 makes the margin non-decreasing in that
    feature, -1 makes it non-increasing, and 0 leaves it unconstrained.
    """
    n_features = matrix.shape[1]
    builder = _TreeBuilder(
        matrix, settings, np.array(monotone_constraints or [0] * n_features)
    )
    rng = np.random.default_rng(settings.seed)
    base_margin = prior_margin(labels)
    margins = np.full(len(labels), base_margin)
    roots = []
    for _ in range(settings.n_trees):
        feature_mask = rng.permutation(n_features) < max(
            1, settings.feature_share * n_features
        )
        roots.append(builder.add_tree(margins, labels, feature_mask))
    return Forest(
        base_margin,
        settings.depth,
        np.array(roots),
        *map(np.array, zip(*builder.nodes)),
    )


class _TreeBuilder:
    def __init__(
        self,
        matrix: np.ndarray,
        settings: BoostingParams,
        monotone_constraints: np.ndarray,
    ) -> None:
        self.matrix = matrix
        self.settings = settings
        self.directions = monotone_constraints
        bins = [np.searchsorted(_bin_edges(column), column) for column in matrix.T]
        self.cells = np.column_stack(bins) + N_BINS * np.arange(len(bins))
        self.nodes: list[tuple[int, float, int, int, float]] = []

    def add_tree(
        self, margins: np.ndarray, labels: np.ndarray, feature_mask: np.ndarray
    ) -> int:
        """Fit a tree to the residuals, update `margins` in place and return the root's index."""
        probabilities = sigmoid(margins)
        grad_stats = np.stack(
            [
                labels - probabilities,
                probabilities * (1 - probabilities),
                np.ones(len(labels)),
            ]
        )

        def build_node(rows: np.ndarray, depth: int, lower: float, upper: float) -> int:
            node = len(self.nodes)
            node_stats = grad_stats[:, rows]
            value = self.settings.rate * float(
                self._leaf(node_stats.sum(axis=1), lower, upper)[0]
            )
            self.nodes.append((0, 0.0, node, node, value))
            split = (
                self._best_split(rows, node_stats, feature_mask, lower, upper)
                if depth
                else None
            )
            if split is None:
                margins[rows] += value
                return node
            feature, is_above, midpoint = split
            # Enforce monotonicity by bounding both subtrees' leaf values at the midpoint.
            bounds = {
                0: [(lower, upper)] * 2,
                1: [(lower, midpoint), (midpoint, upper)],
            }
            left_bounds, right_bounds = (bounds | {-1: bounds[1][::-1]})[
                self.directions[feature]
            ]
            feature_values = self.matrix[rows, feature]
            threshold = (
                feature_values[~is_above].max() + feature_values[is_above].min()
            ) / 2
            children = build_node(rows[~is_above], depth - 1, *left_bounds), build_node(
                rows[is_above], depth - 1, *right_bounds
            )
            self.nodes[node] = (feature, threshold, *children, value)
            return node

        return build_node(np.arange(len(labels)), self.settings.depth, -np.inf, np.inf)

    def _leaf(
        self, grad_sums: np.ndarray, lower: float, upper: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal bounded leaf value and its gain, given summed gradient statistics."""
        neg_gradient = grad_sums[0]
        hessian = grad_sums[1] + self.settings.penalty
        value = np.clip(neg_gradient / hessian, lower, upper)
        return value, value * (neg_gradient - value * hessian / 2)

    def _best_split(
        self,
        rows: np.ndarray,
        grad_stats: np.ndarray,
        feature_mask: np.ndarray,
        lower: float,
        upper: float,
    ) -> tuple[int, np.ndarray, float] | None:
        """Return the best split's feature, right-child row mask and mean child value, or None."""
        bin_indices = self.cells[rows]
        n_features = len(feature_mask)
        histograms = [
            np.bincount(
                bin_indices.ravel(), np.repeat(stat, n_features), n_features * N_BINS
            )
            for stat in grad_stats
        ]
        left_sums = np.reshape(histograms, (3, n_features, N_BINS)).cumsum(axis=2)
        totals = left_sums[:, :, -1:]
        left_value, left_gain = self._leaf(left_sums, lower, upper)
        right_value, right_gain = self._leaf(totals - left_sums, lower, upper)
        is_valid = (
            feature_mask[:, None]
            & (
                np.minimum(left_sums[2], totals[2] - left_sums[2])
                >= self.settings.min_leaf_rows
            )
            & (self.directions[:, None] * (right_value - left_value) >= 0)
        )
        gains = np.where(
            is_valid, left_gain + right_gain - self._leaf(totals, lower, upper)[1], 0
        )
        best_bin = int(gains.argmax())
        if gains.flat[best_bin] < 1e-6:
            return None
        feature = best_bin // N_BINS
        return (
            feature,
            bin_indices[:, feature] > best_bin,
            (left_value.flat[best_bin] + right_value.flat[best_bin]) / 2,
        )


def _bin_edges(values: np.ndarray) -> np.ndarray:
    if not len(values):
        return values
    return np.unique(
        np.quantile(values, np.arange(N_BINS - 1) / (N_BINS - 1), method="lower")
    )
