"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are the sum of an intercept and one lookup table value per binned feature and selected
feature pair. Cyclic boosting fits a shallow tree over each table's bins and adds it to that table,
so the model remains a few small, interpretable tables regardless of the number of rounds.
"""

from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np

_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for binning, interaction selection and boosting."""

    bins: int = 64
    pair_bins: int = 16
    pairs: int = 6
    rounds: int = 150
    pair_rounds: int = 40
    leaves: int = 3
    learning_rate: float = 0.03


class Table(NamedTuple):
    """Log-odds lookup table for one or two features. ``edges`` holds each feature's bin edges."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    values: np.ndarray

    @classmethod
    def empty(cls, features: tuple[int, ...], all_edges: list[np.ndarray]) -> "Table":
        edges = tuple(all_edges[feature] for feature in features)
        return cls(
            features,
            edges,
            np.zeros([len(feature_edges) + 1 for feature_edges in edges]),
        )

    def cells(self, samples: np.ndarray) -> np.ndarray:
        bins = [
            np.searchsorted(edges, samples[:, i])
            for i, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.values.shape).astype(np.int32)


class AdditiveModel(NamedTuple):
    intercept: float
    tables: list[Table]

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        total = np.full(len(samples), self.intercept)
        for table in self.tables:
            total += table.values.ravel()[table.cells(samples)]
        return total

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        return _logistic(self.log_odds(samples))


def fit_additive_model(
    samples: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    params: BoostingParams = BoostingParams(),
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals."""
    intercept = np.log((weights @ labels + 1) / (weights @ (1 - labels) + 1))
    model = AdditiveModel(float(intercept), [])
    if len(set(labels)) < 2:
        return model
    log_odds = model.log_odds(samples)

    def build_histograms(table: Table, cells: np.ndarray) -> np.ndarray:
        """Sum the weighted residuals and log-loss Hessians for each cell."""
        probabilities = _logistic(log_odds)
        terms = (labels - probabilities, probabilities * (1 - probabilities))
        sums = [np.bincount(cells, weights * term, table.values.size) for term in terms]
        return np.reshape(sums, (2, *table.values.shape))

    def boost(tables: list[Table], rounds: int) -> None:
        for table, cells in [
            (table, table.cells(samples)) for table in tables
        ] * rounds:
            sums = build_histograms(table, cells)
            tree = (
                _fit_single_feature_tree(sums, params.leaves)
                if sums.ndim == 2
                else _fit_interaction_tree(sums)[1]
            )
            table.values[...] += params.learning_rate * tree
            log_odds[:] += params.learning_rate * tree.ravel()[cells]
        model.tables.extend(tables)

    main_edges = [_bin_edges(column, params.bins) for column in samples.T]
    boost(
        [
            Table.empty((i,), main_edges)
            for i, edges in enumerate(main_edges)
            if len(edges)
        ],
        params.rounds,
    )

    pair_edges = [_bin_edges(column, params.pair_bins) for column in samples.T]
    nonconstant_features = [i for i, edges in enumerate(pair_edges) if len(edges)]
    pair_tables = [
        Table.empty(pair, pair_edges) for pair in combinations(nonconstant_features, 2)
    ]
    pair_tables.sort(
        key=lambda table: -_fit_interaction_tree(
            build_histograms(table, table.cells(samples))
        )[0]
    )
    boost(pair_tables[: params.pairs], params.pair_rounds)
    return model


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Place bin edges midway between observed values, at quantiles and in the widest gaps."""
    unique_values = np.unique(column)
    quantiles = np.quantile(
        column, np.linspace(0, 1, n_bins - n_bins // 8 - 1), method="lower"
    )
    widest_gaps = np.argsort(-np.diff(unique_values))[: n_bins // 8]
    lower_indices = np.union1d(np.searchsorted(unique_values, quantiles), widest_gaps)
    lower_indices = lower_indices[lower_indices < len(unique_values) - 1]
    return (unique_values[lower_indices] + unique_values[lower_indices + 1]) / 2


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + _L2_PENALTY)


def _newton_step(sums: np.ndarray) -> float:
    return sums[0].sum() / (sums[1].sum() + _L2_PENALTY)


def _fit_single_feature_tree(sums: np.ndarray, max_leaves: int) -> np.ndarray:
    """Grow a single-feature tree by greedy best-first splitting and return its value per bin."""
    n_bins = sums.shape[1]
    prefix_sums = np.concatenate((np.zeros((2, 1)), sums.cumsum(axis=1)), axis=1)
    splits = np.array([0, n_bins])
    for _ in range(min(max_leaves, n_bins) - 1):
        candidates = np.delete(np.arange(n_bins + 1), splits)
        leaf = np.searchsorted(splits, candidates)
        start, middle, end = (
            prefix_sums[:, splits[leaf - 1]],
            prefix_sums[:, candidates],
            prefix_sums[:, splits[leaf]],
        )
        gains = _gain(middle - start) + _gain(end - middle) - _gain(end - start)
        if gains.max() > 0:
            splits = np.sort(np.append(splits, candidates[gains.argmax()]))
    leaf_values = [
        _newton_step(sums[:, start:end]) for start, end in zip(splits, splits[1:])
    ]
    return np.repeat(leaf_values, np.diff(splits))


def _fit_interaction_tree(sums: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the gain and cell values of the best tree with one split on each of two features."""
    top_left = sums.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    quadrants = (
        top_left,
        top - top_left,
        left - top_left,
        total - top - left + top_left,
    )
    gains = sum(map(_gain, quadrants))
    row_split, col_split = np.add(np.unravel_index(gains.argmax(), gains.shape), 1)
    tree = np.zeros(gains.shape)
    for row_slice in (slice(row_split), slice(row_split, None)):
        for col_slice in (slice(col_split), slice(col_split, None)):
            tree[row_slice, col_slice] = _newton_step(sums[:, row_slice, col_slice])
    return gains.max(), tree
