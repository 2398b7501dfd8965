"""Logistic regression on binned features, trained in a single pass over the data.

With fixed bins, the row and positive counts per bin combination are sufficient statistics. Spark
aggregates them, and the result size is bounded by the bins rather than by the data. The counts
are integers, so the model is the same regardless of partitioning.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from skyledger.functions.numbers import clamp, is_finite
from skyledger.operators.cuts import array_literal

_NEWTON_STEPS = 50


@dataclass(frozen=True)
class Binning:
    """Equal-width bins from ``start``, with open-ended outer bins and a missing-value bin."""

    value: Column
    start: float
    width: float
    bands: int

    @property
    def band(self) -> Column:
        scaled = (self.value.cast("double") - self.start) / self.width
        bin_index = clamp(scaled, 0, self.bands - 1).cast("int")
        return F.when(is_finite(scaled), bin_index).otherwise(self.bands)


@dataclass(frozen=True)
class Scorecard:
    """A model whose log-odds are the intercept plus the points for each feature's bin."""

    features: Sequence[Binning]
    intercept: float
    points: Sequence[Sequence[float]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[Binning],
        label: Column,
        penalty: float = 2.0,
    ) -> "Scorecard":
        """Fit a boolean label. The ridge ``penalty`` shrinks differences between adjacent bins."""
        bin_cols = [
            feature.band.alias(f"band_{i}") for i, feature in enumerate(features)
        ]
        counts = df.groupBy(*bin_cols).agg(F.count("*"), F.count_if(label)).toArrow()
        cells = np.column_stack([column.to_numpy() for column in counts.columns])
        *cell_bins, totals, positives = cells[np.lexsort(cells.T)].T

        encodings = [
            _thermometer_encode(f.bands, bins, totals)
            for f, bins in zip(features, cell_bins)
        ]
        design = np.column_stack(
            [
                np.ones(len(totals)),
                *(encoding[bins] for encoding, bins in zip(encodings, cell_bins)),
            ]
        )
        weights = _fit_ridge_logistic(design, totals, positives, penalty)
        feature_weights = np.split(
            weights[1:], np.cumsum([encoding.shape[1] for encoding in encodings])
        )
        points = [
            (encoding @ w).tolist() for encoding, w in zip(encodings, feature_weights)
        ]
        return cls(features, float(weights[0]), points)

    @property
    def probability(self) -> Column:
        log_odds = F.lit(self.intercept)
        for feature, points in zip(self.features, self.points):
            log_odds += F.get(array_literal(list(points), DoubleType()), feature.band)
        return 1 / (1 + F.exp(-log_odds))


def _thermometer_encode(
    num_bins: int, cell_bins: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Return each bin's thermometer encoding, centred so missing values default to the mean."""
    indicators = np.tri(num_bins, num_bins - 1, k=-1)
    bin_counts = np.bincount(cell_bins, totals, minlength=num_bins + 1)[:num_bins]
    encoding = np.zeros((num_bins + 1, num_bins))
    encoding[:num_bins, :-1] = indicators - bin_counts @ indicators / max(
        bin_counts.sum(), 1
    )
    encoding[num_bins, -1] = 1
    return encoding


def _fit_ridge_logistic(
    design: np.ndarray, totals: np.ndarray, positives: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit a ridge logistic regression using Newton's method.

    A small penalty on the intercept keeps it finite when only one class is present.
    """
    ridge = np.full(design.shape[1], penalty)
    ridge[0] = 0.01
    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        gradient = design.T @ (positives - totals * probs) - ridge * weights
        hessian = (design.T * (totals * probs * (1 - probs))) @ design + np.diag(ridge)
        step = np.linalg.solve(hessian, gradient)
        step_norm = np.abs(step).max()
        weights += step / max(step_norm / 2, 1)
        if step_norm < 1e-8:
            break
    return weights
