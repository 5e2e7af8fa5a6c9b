"""A generalised additive model with pairwise interactions for binary classification.

The log-odds are a sum of lookup tables: one per feature and one per selected feature pair. Cyclic
gradient boosting adds a shallow tree to each table in turn (Lou, Caruana, Gehrke and Hooker,
"Accurate Intelligible Models with Pairwise Interactions", 2013).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

FEATURE_BINS = 256
PAIR_BINS = 16
TREE_DEPTH = 2
LEARNING_RATE = 0.05
# Added to each leaf's Hessian sum to shrink the values of leaves with few samples.
L2_REGULARIZATION = 1.0


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _quantile_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return edges for roughly equal-frequency bins, at midpoints between adjacent values."""
    unique_values, counts = np.unique(values, return_counts=True)
    midpoints = (unique_values[:-1] + unique_values[1:]) / 2
    if len(unique_values) <= n_bins:
        return midpoints
    first_bin = (np.cumsum(counts) - counts) * n_bins // len(values)
    return midpoints[np.diff(first_bin) > 0]


def _gain(pull: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    """Return the loss reduction for a leaf.

    ``pull`` is the sum of its negative gradients and ``curvature`` is the sum of its Hessians.
    """
    return pull**2 / (curvature + L2_REGULARIZATION)


def _split_region_sums(histogram: np.ndarray) -> list[np.ndarray]:
    """Return the sums over the halves or quadrants for every choice of one split per axis.

    The last split on an axis lies past its last bin and represents leaving that axis unsplit.
    """
    regions = [histogram]
    for axis in range(histogram.ndim):
        prefix_sums = [region.cumsum(axis) for region in regions]
        regions = [
            *prefix_sums,
            *(prefix.take([-1], axis) - prefix for prefix in prefix_sums),
        ]
    return regions


def _fit_tree(
    pull: np.ndarray, curvature: np.ndarray, depth: int = TREE_DEPTH
) -> np.ndarray:
    """Fit a shallow tree and return its Newton step for each histogram cell.

    ``pull`` and ``curvature`` are the negative gradient and Hessian histograms. Splits for a pair
    are chosen jointly, since an interaction may not be visible in either feature alone.
    """
    if depth:
        gains = sum(map(_gain, _split_region_sums(pull), _split_region_sums(curvature)))
        best_bins = np.unravel_index(gains.argmax(), gains.shape)
        splits = [
            ([i + 1], axis)
            for axis, i in enumerate(best_bins)
            if i + 1 < pull.shape[axis]
        ]
        if splits:
            indices, axis = splits[depth % len(splits)]
            children = zip(
                np.split(pull, indices, axis), np.split(curvature, indices, axis)
            )
            return np.concatenate(
                [_fit_tree(*child, depth - 1) for child in children], axis
            )
    return np.full(pull.shape, pull.sum() / (curvature.sum() + L2_REGULARIZATION))


@dataclass(frozen=True)
class Term:
    """Per-bin log-odds contributions of a feature or feature pair."""

    features: tuple[int, ...]
    edges: Sequence[np.ndarray]
    table: np.ndarray

    @classmethod
    def empty(
        cls, features: tuple[int, ...], samples: np.ndarray, n_bins: int
    ) -> "Term":
        bin_edges = [
            _quantile_bin_edges(samples[:, feature], n_bins) for feature in features
        ]
        return cls(
            features, bin_edges, np.zeros([len(edges) + 1 for edges in bin_edges])
        )

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened lookup table."""
        bins = [
            np.searchsorted(edges, samples[:, i])
            for i, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass
class _Booster:
    """Boosting state: the training data and its current predicted log-odds."""

    rows: np.ndarray
    labels: np.ndarray
    log_odds: np.ndarray

    def _step(self, term: Term, cells: np.ndarray) -> tuple[np.ndarray, float]:
        """Fit a tree for this term to the current residuals and return it with its gain."""
        predicted = _sigmoid(self.log_odds)
        neg_gradient, hessian = (
            np.bincount(cells, derivative, term.table.size).reshape(term.table.shape)
            for derivative in (self.labels - predicted, predicted * (1 - predicted))
        )
        tree = _fit_tree(neg_gradient, hessian)
        return tree, (tree * neg_gradient).sum()

    def gain(self, term: Term) -> float:
        return self._step(term, term.cells(self.rows))[1]

    def boost(self, terms: Sequence[Term], n_rounds: int) -> None:
        term_cells = [(term, term.cells(self.rows)) for term in terms]
        for term, cells in term_cells * n_rounds:
            update = LEARNING_RATE * self._step(term, cells)[0]
            term.table[...] += update
            self.log_odds += update.take(cells)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model. Its input is a matrix with one column per feature."""

    intercept: float
    terms: Sequence[Term]

    @classmethod
    def fit(
        cls, samples: np.ndarray, labels: np.ndarray, n_rounds: int = 60, pairs: int = 6
    ) -> "AdditiveModel":
        """Fit the main effects, then the top ``pairs`` interactions by gain on the residuals.

        ``labels`` lie between 0 and 1. With no training samples, the model always predicts 0.5.
        """
        intercept = float(np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5)))
        if not len(samples):
            return cls(intercept, ())
        booster = _Booster(samples, labels, np.full(len(samples), intercept))
        features = range(samples.shape[1])
        main_effects = [
            Term.empty((feature,), samples, FEATURE_BINS) for feature in features
        ]
        booster.boost(main_effects, n_rounds)
        candidates = (
            Term.empty(pair, samples, PAIR_BINS) for pair in combinations(features, 2)
        )
        interactions = sorted(candidates, key=booster.gain, reverse=True)[:pairs]
        booster.boost(interactions, n_rounds)
        return cls(intercept, (*main_effects, *interactions))

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict each sample's probability of label 1, using one lookup and addition per term."""
        log_odds = np.full(len(samples), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(samples))
        return _sigmoid(log_odds)
