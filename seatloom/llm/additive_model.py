"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are a sum of lookup tables, one per feature and one per selected feature pair. The tables are fitted by
cyclic boosting: each in turn gets a small update from a shallow tree restricted to that table's features.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for fitting the model."""

    n_bins: int = 64
    n_pair_bins: int = 16
    n_pairs: int = 8
    n_cycles: int = 40
    n_pair_cycles: int = 10
    tree_depth: int = 2
    learning_rate: float = 0.05
    # L2 regularization, which shrinks leaves with few samples.
    l2: float = 0.5
    # Gain that a split must exceed, in chi-squared units.
    min_gain: float = 1.0


@dataclass(frozen=True)
class Term:
    """A lookup table of log-odds over the bins of a feature or feature pair."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return the index into the flattened table for each row of `values`."""
        bins = [
            np.searchsorted(edges, values[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    def probability(self, values: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of feature values."""
        log_odds = np.full(len(values), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(values)]
        return _sigmoid(log_odds)


def fit_additive_model(
    values: np.ndarray, labels: np.ndarray, boosting: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit a model to feature `values` and `labels` in [0, 1]. With no training rows, it always predicts 0.5."""
    intercept = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    if not len(labels):
        return AdditiveModel(intercept, ())
    log_odds = np.full(len(labels), intercept)

    def init_terms(n_features: int, n_bins: int) -> list[Term]:
        edges = [_bin_edges(column, n_bins) for column in values.T]
        return [
            Term(
                features,
                tuple(edges[i] for i in features),
                np.zeros([len(edges[i]) + 1 for i in features]),
            )
            for features in combinations(range(len(edges)), n_features)
        ]

    def build_histogram(term: Term, cells: np.ndarray) -> np.ndarray:
        """Sum the gradient and negative Hessian of the log-likelihood for each cell of the term."""
        probs = _sigmoid(log_odds)
        sums = [
            np.bincount(cells, weights, term.table.size)
            for weights in (labels - probs, probs * (1 - probs))
        ]
        return np.reshape(sums, (2, *term.table.shape))

    def boost(terms: list[Term], fit_tree: Callable, n_cycles: int) -> list[Term]:
        for term, cells in [(term, term.cells(values)) for term in terms] * n_cycles:
            step = boosting.learning_rate * fit_tree(
                build_histogram(term, cells), boosting.tree_depth, boosting
            )
            term.table[...] += step
            log_odds[...] += step.ravel()[cells]
        return terms

    main_effects = boost(init_terms(1, boosting.n_bins), _tree, boosting.n_cycles)
    pairs = init_terms(2, boosting.n_pair_bins)
    pairs.sort(
        key=lambda term: -_quadrant_gains(
            build_histogram(term, term.cells(values)), boosting.l2
        ).max()
    )
    return AdditiveModel(
        intercept,
        (
            *main_effects,
            *boost(
                pairs[: boosting.n_pairs], _fit_interaction_tree, boosting.n_pair_cycles
            ),
        ),
    )


def _bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute bin edges at midpoints between adjacent distinct values: most at quantiles, some in the widest gaps."""
    distinct, counts = np.unique(column, return_counts=True)
    n_gaps = n_bins // 8
    quantiles = np.searchsorted(
        np.cumsum(counts), np.linspace(0, len(column), n_bins - n_gaps + 1)[1:-1]
    )
    lower_idx = np.union1d(
        quantiles, np.argsort(-np.diff(distinct), kind="stable")[:n_gaps]
    )
    lower_idx = lower_idx[lower_idx < len(distinct) - 1]
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


def _tree(histogram: np.ndarray, depth: int, boosting: BoostingConfig) -> np.ndarray:
    """Fit a greedy tree to `histogram` and return its Newton step for each cell."""
    total = histogram.reshape(2, -1).sum(axis=1)
    best_gain, best_split = boosting.min_gain, None
    for axis in range(1, histogram.ndim) if depth else ():
        left = (
            np.moveaxis(histogram, axis, 1)
            .reshape(2, histogram.shape[axis], -1)
            .sum(axis=2)
            .cumsum(axis=1)[:, :-1]
        )
        gains = (
            _leaf_score(left, boosting.l2)
            + _leaf_score(total[:, None] - left, boosting.l2)
            - _leaf_score(total, boosting.l2)
        )
        if gains.size and gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (axis, int(gains.argmax()) + 1)
    if best_split is None:
        return np.full(histogram.shape[1:], total[0] / (total[1] + boosting.l2))
    axis, split_idx = best_split
    return np.concatenate(
        [
            _tree(child, depth - 1, boosting)
            for child in np.split(histogram, [split_idx], axis)
        ],
        axis - 1,
    )


def _fit_interaction_tree(
    histogram: np.ndarray, depth: int, boosting: BoostingConfig
) -> np.ndarray:
    """Fit a `_tree` with its root split chosen by quadrant gain, since no single split reveals a pure interaction."""
    split_idx = int(_quadrant_gains(histogram, boosting.l2).max(axis=1).argmax()) + 1
    return np.concatenate(
        [
            _tree(child, depth - 1, boosting)
            for child in np.split(histogram, [split_idx], 1)
            if child.size
        ]
    )


def _quadrant_gains(histogram: np.ndarray, l2: float) -> np.ndarray:
    """For each cell, sum the leaf scores of the four quadrants formed by splitting both axes after it."""
    prefix_sums = histogram.cumsum(axis=1).cumsum(axis=2)
    rows = prefix_sums[:, :, -1:]
    columns = prefix_sums[:, -1:, :]
    total = prefix_sums[:, -1:, -1:]
    quadrants = (
        prefix_sums,
        rows - prefix_sums,
        columns - prefix_sums,
        total - rows - columns + prefix_sums,
    )
    return sum(_leaf_score(quadrant, l2) for quadrant in quadrants)


def _leaf_score(sums: np.ndarray, l2: float) -> np.ndarray:
    gradient, hessian = sums
    return gradient**2 / (hessian + l2)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
