"""Gradient-boosted trees for a yes-or-no label: fitted on a bounded sample, applied in NumPy or as a SQL expression."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row, whose leaf values add up to log-odds.

    Node ``n`` has the children ``2n + 1`` and ``2n + 2``, and a row goes to the second if its feature exceeds the
    node's threshold. A node that doesn't split has an infinite threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """The score of each row of a matrix of features."""
        cells = np.ascontiguousarray(rows).ravel()
        row_starts = np.arange(len(rows)) * rows.shape[1]
        total = np.zeros(len(rows))
        inner = self.features.shape[1]
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            node = np.zeros(len(rows), np.intp)
            for _ in range(inner.bit_length()):
                node = (
                    2 * node
                    + 1
                    + (
                        cells.take(row_starts + features.take(node))
                        > thresholds.take(node)
                    )
                )
            total += leaves.take(node - inner)
        return total

    def to_sql(self, columns: Sequence[str]) -> str:
        """The same score as an expression over one column per feature."""
        inner = self.features.shape[1]

        def subtree(tree: int, node: int) -> str:
            if node >= inner:
                return f"({float(self.leaves[tree, node - inner])!r}D)"
            threshold = float(self.thresholds[tree, node])
            lower = subtree(tree, 2 * node + 1)
            if threshold == np.inf:
                return lower
            return f"if({columns[self.features[tree, node]]} > {threshold!r}D, {subtree(tree, 2 * node + 2)}, {lower})"

        return " + ".join(subtree(tree, 0) for tree in range(len(self.leaves)))


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    rate: float = 0.4,
    ridge: float = 1.0,
    min_gain: float = 0.1,
) -> BoostedTrees:
    """Minimize the logistic loss by Newton steps, growing each tree level by level from histograms of its features."""
    edges = [_bin_edges(column) for column in rows.T]
    binned = np.array(
        [np.searchsorted(cuts, column) for cuts, column in zip(edges, rows.T)], np.uint8
    )
    inner = 2**depth - 1
    everyone = np.arange(len(rows))
    thresholds = np.full((trees, inner), np.inf)
    model = BoostedTrees(
        np.zeros((trees, inner), np.intp), thresholds, np.zeros((trees, inner + 1))
    )
    score = np.zeros(len(rows))
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, curvature, node = (
            labels - chance,
            chance * (1 - chance),
            np.zeros(len(rows), np.intp),
        )
        for level in range(depth):
            gain = _split_gains(binned, node, 2**level, slope, curvature, ridge)
            feature, last_bin = np.divmod(gain.argmax(axis=1), _BINS)
            last_bin[gain.max(axis=1) < min_gain] = _BINS
            for place in np.flatnonzero(last_bin < _BINS):
                model.features[tree, 2**level - 1 + place] = feature[place]
                model.thresholds[tree, 2**level - 1 + place] = edges[feature[place]][
                    last_bin[place]
                ]
            node = 2 * node + (binned[feature[node], everyone] > last_bin[node])
        slopes, curvatures = (
            np.bincount(node, weights, inner + 1) for weights in (slope, curvature)
        )
        model.leaves[tree] = rate * slopes / (curvatures + ridge)
        score += model.leaves[tree, node]
    return model


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Up to ``_BINS - 1`` cuts, each halfway between two neighbouring values."""
    distinct = np.unique(values)
    middles = (distinct[1:] + distinct[:-1]) / 2
    if len(distinct) <= _BINS:
        return middles
    quantiles = np.quantile(values, np.arange(1, _BINS) / _BINS)
    return middles[
        np.unique(np.searchsorted(middles, quantiles).clip(max=len(middles) - 1))
    ]


def _split_gains(
    binned: np.ndarray,
    node: np.ndarray,
    nodes: int,
    slope: np.ndarray,
    curvature: np.ndarray,
    ridge: float,
) -> np.ndarray:
    """For each node, the gain of a split after each bin of each feature."""
    below = np.empty((2, nodes, len(binned), _BINS))
    for feature, bins in enumerate(binned):
        cell = node * _BINS + bins
        for side, weights in enumerate((slope, curvature)):
            below[side, :, feature] = (
                np.bincount(cell, weights, nodes * _BINS)
                .reshape(nodes, _BINS)
                .cumsum(axis=1)
            )
    whole = below[..., -1:]
    lower, upper, unsplit = (
        sums[0] ** 2 / (sums[1] + ridge) for sums in (below, whole - below, whole)
    )
    return (lower + upper - unsplit).reshape(nodes, -1)
