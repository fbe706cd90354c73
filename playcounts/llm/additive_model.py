"""A generalised additive model with pairwise interactions (Lou, Caruana et al., KDD 2013).

The log-odds are an intercept plus one lookup table entry per term, where a term is a feature or a
feature pair. Cyclic boosting adds a shallow tree to each term's table in turn, so the fitted model
stores no trees, and every table can be inspected and plotted.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. ``shrinkage`` is the L2 penalty on leaf values."""

    cycles: int = 60
    learning_rate: float = 0.05
    shrinkage: float = 1.0
    bins: int = 128
    pair_bins: int = 16
    pairs: int = 5
    pair_cycles: int = 20


@dataclass(frozen=True)
class Term:
    """A log-odds lookup table with one axis per feature, and the bin edges of each axis."""

    features: tuple[int, ...]
    cuts: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, rows: np.ndarray, features: tuple[int, ...], bins: int) -> "Term":
        bin_edges = tuple(_cuts(rows[:, feature], bins) for feature in features)
        return cls(
            features, bin_edges, np.zeros([len(edges) + 1 for edges in bin_edges])
        )

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.searchsorted(edges, rows[:, i])
            for i, edges in zip(self.features, self.cuts)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        log_odds = np.full(len(rows), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(rows)]
        return _sigmoid(log_odds)


def fit_additive_model(
    rows: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals.

    Labels are 0 or 1. With no training rows, the model always predicts 0.5.
    """
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(labels):
        return AdditiveModel(intercept, ())
    booster = _Booster(rows, labels, np.full(len(labels), intercept), params)
    features = range(rows.shape[1])
    main_effects = [Term.blank(rows, (feature,), params.bins) for feature in features]
    booster.cycle(main_effects, params.cycles)
    candidates = [
        Term.blank(rows, pair, params.pair_bins) for pair in combinations(features, 2)
    ]
    interactions = sorted(candidates, key=booster.strength, reverse=True)[
        : params.pairs
    ]
    booster.cycle(interactions, params.pair_cycles)
    return AdditiveModel(intercept, (*main_effects, *interactions))


@dataclass
class _Booster:
    """Histogram-based gradient booster that holds the training rows and their current log-odds."""

    rows: np.ndarray
    labels: np.ndarray
    log_odds: np.ndarray
    settings: BoostingParams

    def cycle(self, terms: list[Term], cycles: int) -> None:
        term_cells = [(term, term.cells(self.rows)) for term in terms]
        for _ in range(cycles):
            for term, cells in term_cells:
                step = self.settings.learning_rate * self._best_tree(term, cells)[0]
                term.table[...] += step
                self.log_odds += step.ravel()[cells]

    def strength(self, term: Term) -> float:
        return self._best_tree(term, term.cells(self.rows))[1]

    def _best_tree(self, term: Term, cells: np.ndarray) -> tuple[np.ndarray, float]:
        """Return the highest-gain tree with one split per axis, as a table, and its gain."""
        probs = _sigmoid(self.log_odds)
        residual_sums, hessian_sums = (
            _leaf_sums(
                np.bincount(cells, values, term.table.size).reshape(term.table.shape)
            )
            for values in (self.labels - probs, probs * (1 - probs))
        )
        leaf_values = residual_sums / (hessian_sums + self.settings.shrinkage)
        ndim = term.table.ndim
        gains = (residual_sums * leaf_values).sum(axis=tuple(range(ndim)))
        # Splits across empty bins tie on gain. Pick the middle one for the widest margin.
        best_splits = np.argwhere(gains == gains.max())
        split = best_splits[len(best_splits) // 2]
        sides = [
            (np.arange(size) > i).astype(int)
            for size, i in zip(term.table.shape, split)
        ]
        return leaf_values[(..., *split)][np.ix_(*sides)], float(gains.max())


def _leaf_sums(histogram: np.ndarray) -> np.ndarray:
    """Return leaf sums for every candidate split, indexed by side on each axis, then by split."""
    sums = histogram
    for axis in range(-1, -histogram.ndim - 1, -1):
        left_sums = sums.cumsum(axis)
        sums = np.stack([left_sums, left_sums.take([-1], axis) - left_sums])
    return sums


def _cuts(values: np.ndarray, bins: int) -> np.ndarray:
    """Return bin edges: half quantiles to resolve dense ranges, half uniform to resolve gaps."""
    levels = np.linspace(0, 1, bins // 2 + 1)[1:-1]
    return np.union1d(
        np.quantile(values, levels), values.min() + np.ptp(values) * levels
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
