"""A generalised additive model with pairwise interactions (Lou et al., 2013).

Features are binned. Shallow trees are boosted on one feature at a time, and their leaf values are
accumulated into one lookup table per feature. The pairs that best explain the residuals then get
two-dimensional tables in the same way. A prediction is a sum of table entries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from starmart.llm.training import prior_logit, sigmoid


@dataclass(frozen=True)
class BoostingConfig:
    cycles: int = 40
    learning_rate: float = 0.1
    bins: int = 64
    pairs: int = 6
    pair_bins: int = 16
    leaf_penalty: float = 1.0


@dataclass(frozen=True)
class Term:
    """A lookup table of log-odds over the bins of one or two features."""

    features: tuple[int, ...]
    cuts: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, features: Sequence[int], bin_edges: Sequence[np.ndarray]) -> Term:
        term_edges = tuple(bin_edges[feature] for feature in features)
        return cls(
            tuple(features),
            term_edges,
            np.zeros([len(edges) + 1 for edges in term_edges]),
        )

    def cells(self, matrix: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.searchsorted(edges, matrix[:, feature])
            for feature, edges in zip(self.features, self.cuts)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return bin edges, half at quantiles and half evenly spaced to resolve rare extreme values."""
    fractions = np.linspace(0, 1, num_bins // 2 + 1)[1:-1]
    return np.unique(
        [*np.quantile(values, fractions), *(values.min() + fractions * np.ptp(values))]
    )


def _sums(
    cells: np.ndarray, shape: tuple, labels: np.ndarray, probs: np.ndarray
) -> np.ndarray:
    """Return the per-cell sums of the residuals and of their variances."""
    weights = (labels - probs, probs * (1 - probs))
    return np.stack(
        [
            np.bincount(cells, weight, np.prod(shape)).reshape(shape)
            for weight in weights
        ]
    )


def _find_best_split(sums: np.ndarray, axis: int, penalty: float) -> tuple[float, int]:
    """Return the gain of the best split along an axis and the number of bins to its left."""
    left = (
        np.moveaxis(sums, axis + 1, 1)
        .reshape(2, sums.shape[axis + 1], -1)
        .sum(2)
        .cumsum(1)
    )
    right = left[:, -1:] - left
    scores = left[0] ** 2 / (left[1] + penalty) + right[0] ** 2 / (right[1] + penalty)
    # Empty bins cause ties between adjacent splits. Pick the middle one to maximise the margin.
    best_splits = np.flatnonzero(scores == scores.max())
    return scores.max() - scores[-1], best_splits[len(best_splits) // 2] + 1


def _fit_tree(sums: np.ndarray, penalty: float, depth: int = 2) -> np.ndarray:
    """Fit a greedy tree and return, for each cell, the Newton step of its leaf."""
    if depth:
        splits = [
            (*_find_best_split(sums, axis, penalty), axis)
            for axis in range(sums.ndim - 1)
        ]
        gain, split_index, axis = max(splits)
        if gain > 0:
            children = np.split(sums, [split_index], axis + 1)
            return np.concatenate(
                [_fit_tree(child, penalty, depth - 1) for child in children], axis
            )
    return np.full(sums.shape[1:], sums[0].sum() / (sums[1].sum() + penalty))


def _interaction_gain(sums: np.ndarray, penalty: float) -> float:
    """Score a feature pair by how well its best four-quadrant split explains the residuals."""
    cumulative = sums.cumsum(1).cumsum(2)
    rows = cumulative[:, :, -1:]
    columns = cumulative[:, -1:, :]
    total = cumulative[:, -1:, -1:]
    quadrants = (
        cumulative,
        rows - cumulative,
        columns - cumulative,
        total - rows - columns + cumulative,
    )
    return sum(
        quadrant[0] ** 2 / (quadrant[1] + penalty) for quadrant in quadrants
    ).max()


def _boost(
    terms: Sequence[Term],
    matrix: np.ndarray,
    labels: np.ndarray,
    logits: np.ndarray,
    config: BoostingConfig,
) -> None:
    """Run cyclic boosting with shallow trees, updating each term's table and ``logits`` in place."""
    term_cells = [(term.table, term.cells(matrix)) for term in terms]
    for table, cells in term_cells * config.cycles:
        sums = _sums(cells, table.shape, labels, sigmoid(logits))
        step = config.learning_rate * _fit_tree(sums, config.leaf_penalty)
        table += step
        logits += step.ravel()[cells]


def _select_interactions(
    matrix: np.ndarray, labels: np.ndarray, probs: np.ndarray, config: BoostingConfig
) -> list[Term]:
    def score_interaction(term: Term) -> float:
        sums = _sums(term.cells(matrix), term.table.shape, labels, probs)
        return _interaction_gain(sums, config.leaf_penalty)

    bin_edges = [_compute_bin_edges(column, config.pair_bins) for column in matrix.T]
    candidates = [
        Term.blank(pair, bin_edges) for pair in combinations(range(len(bin_edges)), 2)
    ]
    return sorted(candidates, key=score_interaction, reverse=True)[: config.pairs]


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    @classmethod
    def fit(
        cls,
        matrix: np.ndarray,
        labels: np.ndarray,
        config: BoostingConfig = BoostingConfig(),
    ) -> AdditiveModel:
        """Fit on a feature matrix with one row per example and labels of 0 or 1."""
        intercept = prior_logit(labels)
        if not len(labels):
            return cls(intercept, ())
        logits = np.full(len(labels), intercept)
        bin_edges = [_compute_bin_edges(column, config.bins) for column in matrix.T]
        main_effects = [
            Term.blank([feature], bin_edges) for feature in range(len(bin_edges))
        ]
        _boost(main_effects, matrix, labels, logits, config)
        interactions = _select_interactions(matrix, labels, sigmoid(logits), config)
        _boost(interactions, matrix, labels, logits, config)
        return cls(intercept, (*main_effects, *interactions))

    def contributions(self, matrix: np.ndarray) -> np.ndarray:
        """Return the log-odds contribution of each term (rows) to each example (columns)."""
        term_logits = [term.table.ravel()[term.cells(matrix)] for term in self.terms]
        return np.reshape(term_logits, (len(self.terms), len(matrix)))

    def probabilities(self, matrix: np.ndarray) -> np.ndarray:
        return sigmoid(self.intercept + self.contributions(matrix).sum(axis=0))
