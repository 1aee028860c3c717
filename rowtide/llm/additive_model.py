"""A generalised additive model with pairwise interactions (GA2M) for binary classification.

The log-odds are a sum of table lookups: one table per feature and one per selected feature pair. The tables
are trained by cyclic gradient boosting of shallow trees, one term at a time. See Lou, Caruana, Gehrke and
Hooker, "Accurate intelligible models with pairwise interactions" (2013).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, product

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. `ridge` is the L2 penalty, which shrinks leaves with little support towards zero."""

    rounds: int = 60
    bins: int = 64
    pairs: int = 8
    pair_rounds: int = 20
    pair_bins: int = 12
    learning_rate: float = 0.05
    ridge: float = 2.0


@dataclass(frozen=True)
class Term:
    """A lookup table with one axis per feature. `edges` holds the bin edges of each axis."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, features: tuple[int, ...], all_edges: Sequence[np.ndarray]) -> Term:
        edges = tuple(all_edges[feature] for feature in features)
        return cls(
            features, edges, np.zeros([len(axis_edges) + 1 for axis_edges in edges])
        )

    def cells(self, X: np.ndarray) -> np.ndarray:
        """Return the index into the flattened table for each row of the feature matrix."""
        bins = [
            np.searchsorted(self.edges[axis], X[:, feature])
            for axis, feature in enumerate(self.features)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model. Its size is tens of kilobytes, regardless of the number of training examples."""

    intercept: float
    terms: tuple[Term, ...]

    @classmethod
    def fit(
        cls, X: np.ndarray, y: np.ndarray, config: BoostingConfig = BoostingConfig()
    ) -> AdditiveModel:
        """Fit a model to features `X` and labels `y` in [0, 1]. With no training rows, it always predicts 0.5."""
        intercept = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
        if not len(y):
            return cls(intercept, ())
        log_odds = np.full(len(y), intercept)
        edges = [_bin_edges(values, config.bins) for values in X.T]
        main_effects = [Term.blank((feature,), edges) for feature in range(len(edges))]
        _boost(main_effects, X, y, log_odds, config.rounds, config)
        interactions = _select_interaction_terms(X, y, log_odds, config)
        _boost(interactions, X, y, log_odds, config.pair_rounds, config)
        return cls(intercept, (*main_effects, *interactions))

    def probabilities(self, X: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of the feature matrix."""
        log_odds = np.full(len(X), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(X)]
        return _sigmoid(log_odds)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return bin edges midway between observed values: half at quantiles and half in the widest gaps."""
    distinct, counts = np.unique(values, return_counts=True)
    quantile_indices = np.searchsorted(
        np.cumsum(counts), np.arange(1, max_bins // 2) * len(values) / (max_bins // 2)
    )
    split_indices = np.union1d(
        quantile_indices, np.argsort(-np.diff(distinct), kind="stable")[: max_bins // 2]
    )
    split_indices = split_indices[split_indices < len(distinct) - 1]
    return (distinct[split_indices].astype(float) + distinct[split_indices + 1]) / 2


def _loss_derivatives(
    y: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the residual (negative gradient) and Hessian of the log loss for each example."""
    probabilities = _sigmoid(log_odds)
    return y - probabilities, probabilities * (1 - probabilities)


def _histogram(
    cells: np.ndarray,
    derivatives: tuple[np.ndarray, np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the residuals and Hessians per table cell, stacked along a last axis of size two."""
    return np.stack(
        [
            np.bincount(cells, values, np.prod(shape)).reshape(shape)
            for values in derivatives
        ],
        axis=-1,
    )


def _boost(
    terms: Sequence[Term],
    X: np.ndarray,
    y: np.ndarray,
    log_odds: np.ndarray,
    rounds: int,
    config: BoostingConfig,
) -> None:
    """Add one depth-two tree to each term per round, updating the terms and `log_odds` in place."""
    cells_by_term = [term.cells(X) for term in terms]
    for _ in range(rounds):
        for term, cells in zip(terms, cells_by_term, strict=True):
            histogram = _histogram(
                cells, _loss_derivatives(y, log_odds), term.table.shape
            )
            step = config.learning_rate * _fit_tree(histogram, config.ridge)
            term.table[...] += step
            log_odds += step.ravel()[cells]


def _select_interaction_terms(
    X: np.ndarray, y: np.ndarray, log_odds: np.ndarray, config: BoostingConfig
) -> list[Term]:
    """Return zero-initialised terms for the feature pairs with the highest quadrant split gain on the residuals."""
    edges = [_bin_edges(values, config.pair_bins) for values in X.T]
    bins = [
        np.searchsorted(feature_edges, values)
        for feature_edges, values in zip(edges, X.T, strict=True)
    ]
    derivatives = _loss_derivatives(y, log_odds)

    def score_interaction(term: Term) -> float:
        cells = np.ravel_multi_index(
            [bins[feature] for feature in term.features], term.table.shape
        )
        return _quadrant_gains(
            _histogram(cells, derivatives, term.table.shape), config.ridge
        ).max()

    candidates = [
        Term.blank(pair, edges) for pair in combinations(range(len(edges)), 2)
    ]
    return sorted(candidates, key=score_interaction, reverse=True)[: config.pairs]


def _gain(sums: np.ndarray, ridge: float) -> np.ndarray:
    return sums[..., 0] ** 2 / (sums[..., 1] + ridge)


def _quadrant_gains(histogram: np.ndarray, ridge: float) -> np.ndarray:
    """Return the gain from splitting both axes after each cell of an interaction table."""
    top_left = histogram.cumsum(axis=0).cumsum(axis=1)
    top = top_left[:, -1:]
    left = top_left[-1:]
    total = top_left[-1, -1]
    quadrants = top_left, top - top_left, left - top_left, total - top - left + top_left
    return sum(_gain(sums, ridge) for sums in quadrants)


def _best_split(
    histogram: np.ndarray, bins: slice, ridge: float
) -> tuple[slice, slice]:
    """Split a range of one feature's bins at the point of maximum gain. The right side may be empty."""
    left_sums = histogram[bins].cumsum(axis=0)
    split = (
        bins.start
        + 1
        + np.argmax(_gain(left_sums, ridge) + _gain(left_sums[-1] - left_sums, ridge))
        if len(left_sums)
        else bins.stop
    )
    return slice(bins.start, split), slice(split, bins.stop)


def _fit_tree(histogram: np.ndarray, ridge: float) -> np.ndarray:
    """Fit a four-leaf tree and return it as a lookup table. Leaves are ranges of one feature or quadrants of a pair."""
    table = np.zeros(histogram.shape[:-1])
    if table.ndim == 1:
        children = _best_split(histogram, slice(0, len(table)), ridge)
        leaves = [
            leaf for child in children for leaf in _best_split(histogram, child, ridge)
        ]
    else:
        splits = np.unravel_index(
            np.argmax(_quadrant_gains(histogram, ridge)), table.shape
        )
        leaves = product(
            *[(slice(None, split + 1), slice(split + 1, None)) for split in splits]
        )
    for leaf in leaves:
        residual, hessian = histogram[leaf].reshape(-1, 2).sum(axis=0)
        table[leaf] = residual / (hessian + ridge)
    return table
