"""A generalised additive model with pairwise interactions (Lou et al., KDD 2012 and 2013).

The log-odds are a sum of table lookups, one per feature and one per selected feature pair. Each
lookup table is the sum of many shallow trees, fitted by cyclic gradient boosting over the terms.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np

BINS = 64
PAIR_BINS = 16
TREE_DEPTH = 2
LEARNING_RATE = 0.05
RIDGE = 1.0

type Term = tuple[int, ...]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass
class AdditiveModel:
    """Binary classifier with per-feature bin edges and a log-odds lookup table for each term."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        num_rounds: int = 40,
        pairs: int = 8,
    ) -> AdditiveModel:
        """Fit the main effects, then the `pairs` interactions that best explain the residuals."""
        intercept = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        model = cls(
            [_compute_bin_edges(column) for column in features.T], float(intercept)
        )
        bins = model._bins(features)
        model._boost([(i,) for i in range(len(bins))], bins, labels, num_rounds)
        predictions = sigmoid(model._log_odds(bins))

        def interaction_gain(pair: Term) -> float:
            gradient, hessian = _build_histograms(
                pair, _get_cell_indices(pair, bins), labels, predictions
            )
            return (_grow_tree(gradient, hessian) * gradient).sum()

        top_pairs = sorted(
            combinations(range(len(bins)), 2), key=interaction_gain, reverse=True
        )[:pairs]
        model._boost(top_pairs, bins, labels, num_rounds)
        return model

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of features."""
        return sigmoid(self._log_odds(self._bins(features)))

    def _bins(self, features: np.ndarray) -> np.ndarray:
        return np.array(list(map(np.searchsorted, self.edges, features.T)))

    def _log_odds(self, bins: np.ndarray) -> np.ndarray:
        contributions = (
            table.take(_get_cell_indices(term, bins))
            for term, table in self.tables.items()
        )
        return sum(contributions, np.full(bins.shape[1], self.intercept))

    def _boost(
        self, terms: list[Term], bins: np.ndarray, labels: np.ndarray, num_rounds: int
    ) -> None:
        log_odds = self._log_odds(bins)
        for term, cell_indices in [
            (term, _get_cell_indices(term, bins)) for term in terms
        ] * num_rounds:
            step = LEARNING_RATE * _grow_tree(
                *_build_histograms(term, cell_indices, labels, sigmoid(log_odds))
            )
            self.tables[term] = self.tables.get(term, 0) + step
            log_odds += step.take(cell_indices)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Place bin edges midway between quantiles, so a gap between classes splits at its midpoint."""
    if not len(values):
        return np.empty(0)
    quantiles = np.unique(
        np.quantile(values, np.linspace(0, 1, BINS), method="nearest")
    )
    return (quantiles[1:] + quantiles[:-1]) / 2


def _get_cell_indices(term: Term, bins: np.ndarray) -> np.ndarray:
    if len(term) == 1:
        return bins[term[0]]
    row_bins, col_bins = bins[list(term)] // (BINS // PAIR_BINS)
    return row_bins * PAIR_BINS + col_bins


def _build_histograms(
    term: Term, cell_indices: np.ndarray, labels: np.ndarray, predictions: np.ndarray
) -> list[np.ndarray]:
    """Sum the log-likelihood's gradient and negated Hessian for each cell of a term's table."""
    shape = (BINS,) if len(term) == 1 else (PAIR_BINS, PAIR_BINS)
    weights = (labels - predictions, predictions * (1 - predictions))
    return [
        np.bincount(cell_indices, weight, np.prod(shape)).reshape(shape)
        for weight in weights
    ]


def _grow_tree(
    gradient: np.ndarray, hessian: np.ndarray, depth: int = TREE_DEPTH
) -> np.ndarray:
    """Fit a tree to the histograms and return each cell's leaf value (a Newton step).

    For a feature pair, the first split is scored together with the best split of each half along
    the other axis, because an interaction may show no gain from any single split.
    """
    histograms = np.stack([gradient, hessian])
    totals = histograms.reshape(2, -1).sum(axis=1)
    best_gain, best_split = _leaf_gain(totals), None
    for axis in range(gradient.ndim if depth else 0):
        axis_histograms = np.moveaxis(histograms, axis + 1, 1).reshape(
            2, gradient.shape[axis], -1
        )
        prefix_sums = axis_histograms.cumsum(axis=1).cumsum(axis=2)[
            :, :, 0 if depth > 1 else -1 :
        ]
        halves = prefix_sums[:, :-1], prefix_sums[:, -1:] - prefix_sums[:, :-1]
        gains = sum(
            (_leaf_gain(half) + _leaf_gain(half[:, :, -1:] - half)).max(axis=1)
            for half in halves
        )
        if len(gains) and gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (axis, gains.argmax() + 1)
    if best_split is None:
        return np.full(gradient.shape, totals[0] / (totals[1] + RIDGE))
    axis, split_index = best_split
    subtrees = [
        _grow_tree(*half, depth - 1)
        for half in np.split(histograms, [split_index], axis + 1)
    ]
    return np.concatenate(subtrees, axis)


def _leaf_gain(sums: np.ndarray) -> np.ndarray:
    gradient, hessian = sums
    return gradient**2 / (hessian + RIDGE)
