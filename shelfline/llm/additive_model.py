"""A generalized additive model with pairwise interactions for binary (0/1) classification.

The log-odds are a sum of lookup tables, one per feature and one per selected feature pair (Lou, Caruana, Gehrke
and Hooker, "Accurate Intelligible Models with Pairwise Interactions", 2013). Cyclic boosting adds a shallow tree to
each table in turn with a small learning rate, which spreads the effect across correlated features. Each tree is fit
to the table's gradient histogram and immediately merged into the table, so scoring needs no tree traversal.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. ``leaf_penalty`` is an L2 penalty that shrinks leaves with little support."""

    cycles: int = 60
    learning_rate: float = 0.1
    tree_depth: int = 2
    leaf_penalty: float = 1.0
    bins: int = 128
    pairs: int = 6
    pair_bins: int = 24


@dataclass(frozen=True)
class Term:
    """A log-odds lookup table over one or two binned features, with bin boundaries in ``edges``."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.searchsorted(edges, rows[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model consisting of an intercept and additive terms."""

    intercept: float
    terms: tuple[Term, ...] = ()

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each feature row."""
        log_odds = np.full(len(rows), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(rows))
        return sigmoid(log_odds)


def fit_additive_model(
    rows: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> AdditiveModel:
    """Fit a main effect per feature, then the pairwise interactions with the highest gain on the residuals.

    If either class is absent, return a constant model that predicts the smoothed positive rate.
    """
    n_positive = labels.sum()
    intercept = float(np.log((n_positive + 1) / (len(labels) - n_positive + 1)))
    if n_positive in (0, len(labels)):
        return AdditiveModel(intercept)
    booster = _Booster(rows, labels, intercept, params)
    features = range(rows.shape[1])

    main_effects = _init_terms(rows, [(feature,) for feature in features], params.bins)
    booster.boost(main_effects)
    candidates = _init_terms(rows, list(combinations(features, 2)), params.pair_bins)
    interactions = sorted(candidates, key=booster.gain, reverse=True)[: params.pairs]
    booster.boost(interactions)
    return AdditiveModel(intercept, (*main_effects, *interactions))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


class _Booster:
    """Boosting state: the training data and its predicted log-odds under the terms fitted so far."""

    def __init__(
        self,
        rows: np.ndarray,
        labels: np.ndarray,
        intercept: float,
        params: BoostingParams,
    ):
        self._rows = rows
        self._labels = labels
        self._boosting = params
        self._log_odds = np.full(len(rows), intercept)

    def boost(self, terms: Sequence[Term]) -> None:
        indexed_tables = [(term.table, term.cells(self._rows)) for term in terms]
        for _ in range(self._boosting.cycles):
            for table, cells in indexed_tables:
                step = self._boosting.learning_rate * self._next_tree(table, cells)[0]
                table += step
                self._log_odds += step.take(cells)

    def gain(self, term: Term) -> float:
        return self._next_tree(term.table, term.cells(self._rows))[1]

    def _next_tree(
        self, table: np.ndarray, cells: np.ndarray
    ) -> tuple[np.ndarray, float]:
        predictions = sigmoid(self._log_odds)
        residuals = np.bincount(cells, self._labels - predictions, table.size).reshape(
            table.shape
        )
        weights = np.bincount(
            cells, predictions * (1 - predictions), table.size
        ).reshape(table.shape)
        return _grow_tree(
            residuals, weights, self._boosting.tree_depth, self._boosting.leaf_penalty
        )


def _grow_tree(
    residuals: np.ndarray, weights: np.ndarray, depth: int, penalty: float
) -> tuple[np.ndarray, float]:
    """Greedily fit a tree to a histogram and return each cell's leaf value (Newton step) and the total split gain."""
    residual, weight = residuals.sum(), weights.sum()
    best_gain, best_split = 0.0, None
    for axis, n_bins in enumerate(residuals.shape):
        if depth == 0 or n_bins == 1:
            continue
        other_axes = tuple(other for other in range(residuals.ndim) if other != axis)
        left, left_weight = (
            values.sum(other_axes).cumsum()[:-1] for values in (residuals, weights)
        )
        gains = left**2 / (left_weight + penalty) + (residual - left) ** 2 / (
            weight - left_weight + penalty
        )
        gain = gains.max() - residual**2 / (weight + penalty)
        if gain > best_gain:
            best_gain = gain
            best_split = ([gains.argmax() + 1], axis)
    if best_split is None:
        return np.full(residuals.shape, residual / (weight + penalty)), 0.0
    children = zip(np.split(residuals, *best_split), np.split(weights, *best_split))
    steps, gains = zip(*(_grow_tree(*child, depth - 1, penalty) for child in children))
    return np.concatenate(steps, best_split[1]), best_gain + sum(gains)


def _init_terms(
    rows: np.ndarray, feature_sets: Sequence[tuple[int, ...]], bins: int
) -> list[Term]:
    edges = [_bin_edges(values, bins) for values in rows.T]
    return [
        Term(
            features,
            tuple(edges[i] for i in features),
            np.zeros([len(edges[i]) + 1 for i in features]),
        )
        for features in feature_sets
    ]


def _bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return midpoints between adjacent values at quantiles and in the widest gaps, which often separate classes."""
    distinct = np.unique(values)
    quantile_idx = np.searchsorted(
        distinct,
        np.quantile(values, np.linspace(0, 1, bins - bins // 4), method="lower"),
    )
    gap_idx = np.argsort(-np.diff(distinct), kind="stable")[: bins // 4]
    lower_idx = np.union1d(quantile_idx[quantile_idx < len(distinct) - 1], gap_idx)
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2
