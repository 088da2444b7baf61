"""A sparse noisy-OR classifier: each active feature independently causes a positive label with its own probability."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Minimum log-likelihood ratio against the base rate, in nats, for a feature to be a candidate.
MIN_EVIDENCE = 5.0
# During feature selection, a positive example's weight is multiplied by this each time a selected feature covers it.
COVERED_DISCOUNT = 0.5
# Prior odds: one feature in this many is assumed to be a true cause.
FEATURES_PER_CAUSE = 20_000
_EM_ITERATIONS = 40


class Examples(NamedTuple):
    """A sparse binary feature matrix in COO format: example ``rows[k]`` has feature ``features[k]``."""

    rows: np.ndarray
    features: np.ndarray
    size: int

    @classmethod
    def of(cls, feature_lists: pa.ListArray) -> "Examples":
        """Build the matrix from each example's list of distinct features."""
        return cls(
            feature_lists.value_parent_indices().to_numpy(),
            feature_lists.flatten().to_numpy(),
            len(feature_lists),
        )

    def total(self, values: np.ndarray, feature_count: int) -> np.ndarray:
        """For each feature, sum the per-example ``values`` over the examples that have it."""
        return np.bincount(self.features, values[self.rows], feature_count)

    def chances(self, strengths: np.ndarray, leak: float) -> np.ndarray:
        """Return each example's probability of being positive. ``leak`` is the probability with no active features."""
        return 1 - (1 - leak) * np.exp(
            np.bincount(self.rows, np.log1p(-strengths)[self.features], self.size)
        )


def select_features(
    examples: Examples, is_positive: np.ndarray, weights: np.ndarray, feature_count: int
) -> np.ndarray:
    """Return a mask of features selected by weighted covering, skipping those that only co-occur with better ones."""
    positives, negatives, evidence = _compute_feature_stats(
        examples, is_positive, weights, feature_count
    )
    is_candidate = evidence >= MIN_EVIDENCE
    residual_weights = weights * is_positive
    is_selected = np.zeros(feature_count, bool)
    while (
        gains := is_candidate
        * (examples.total(residual_weights, feature_count) - negatives)
    ).max(initial=0) >= 1:
        best = gains.argmax()
        covered = is_positive & np.isin(
            np.arange(examples.size), examples.rows[examples.features == best]
        )
        is_selected[best] = True
        is_candidate &= (
            examples.total(weights * covered, feature_count) < positives
        ) | (negatives < negatives[best])
        residual_weights[covered] *= COVERED_DISCOUNT
    return is_selected


def fit_strengths(
    examples: Examples,
    is_positive: np.ndarray,
    weights: np.ndarray,
    is_selected: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit the feature strengths and leak probability by expectation maximization.

    Each iteration splits responsibility for every positive label among its causes, then re-estimates their strengths.
    """
    positives, negatives, evidence = _compute_feature_stats(
        examples, is_positive, weights, len(is_selected)
    )
    # With many features, some correlate by chance. These keep their strength only if nothing else explains the labels.
    support = positives + negatives
    causal_prob = 1 / (1 + FEATURES_PER_CAUSE * np.exp(-evidence))
    prior = is_selected * causal_prob * positives / (support + 1)
    strengths, leak = prior, 0.01
    for _ in range(_EM_ITERATIONS):
        responsibility_scale = weights * is_positive / examples.chances(strengths, leak)
        strengths = (
            strengths * examples.total(responsibility_scale, len(is_selected)) + prior
        ) / (support + 1)
        leak = min(
            (leak * responsibility_scale.sum() + 0.01) / (weights.sum() + 1), 0.25
        )
    return strengths, float(leak)


def _compute_feature_stats(
    examples: Examples, is_positive: np.ndarray, weights: np.ndarray, feature_count: int
) -> tuple:
    """Return each feature's weighted positive and negative counts and log-likelihood ratio against the base rate."""
    positives, negatives = (
        examples.total(weights * mask, feature_count)
        for mask in (is_positive, ~is_positive)
    )
    base_rate = (weights[is_positive].sum() + 0.5) / (weights.sum() + 1)
    rate = (positives + 1e-9) / (positives + negatives + 1)
    return (
        positives,
        negatives,
        positives * np.log(rate / base_rate)
        + negatives * np.log((1 - rate) / (1 - base_rate)),
    )
