"""Daily fits of the station's orbit, and manoeuvre detection based on those fits.

On a circular orbit, sin(latitude) = sin(inclination) * sin(2 pi (t - node) / period).
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import geo, times
from skyledger.functions.numbers import clamp
from skyledger.session import get_shuffle_partitions

PERIOD_RANGE_S = (5400.0, 5800.0)

_FIT_SCHEMA = (
    "day long, readings long, period_s double, inclination_deg double, node_s double, "
    "median_error_deg double, first_unix long, last_unix long"
)
_CANDIDATE_RATES = 2 * np.pi / np.linspace(*PERIOD_RANGE_S, 81)
_MAX_STARTS = 40
_REFINEMENT_ITERATIONS = 12
_GOOD_FIT_DEG = 0.005
_USABLE_FIT_DEG = 0.02
_MIN_READINGS_FOR_PERIOD = 20

# (median error, a, b, rate)
_SinusoidFit = tuple[float, float, float, float]


def fit_orbits(positions: DataFrame, min_readings: int = 60) -> DataFrame:
    """Fit the period, inclination and ascending node time for each UTC day with enough readings.

    The fit follows the majority of a day's readings, so it is robust to outliers. Positions are
    unique per second, so each daily group has at most 86,400 rows.
    """
    return _fit_daily_orbits(positions, min_readings).select(
        times.date_from_epoch_day(F.col("day")).alias("track_date"),
        "readings",
        "period_s",
        "inclination_deg",
        "node_s",
        "median_error_deg",
    )


def find_manoeuvres(positions: DataFrame, min_gain_s: float = 1.0) -> DataFrame:
    """Detect orbit-raising manoeuvres from sustained increases in the daily period.

    Drag shortens the period steadily, so ``period_gain_s`` is measured against the expected drift
    since the last fitted day. An increase reversed by an adjacent change is a bad fit, not a burn.

    The burn lies between ``earliest_unix`` and ``latest_unix``, the midpoints of the fitted
    readings on either side. After a burn, phase lag accumulates at a known rate, so the total lag
    gives ``manoeuvre_unix``. Multiple burns within one data outage are reported as one.
    """
    fits_df = _fit_daily_orbits(positions, _MIN_READINGS_FOR_PERIOD).where(
        (F.col("median_error_deg") <= _USABLE_FIT_DEG)
        & (F.col("last_unix") - F.col("first_unix") >= PERIOD_RANGE_S[1])
    )
    midpoint = F.expr("(first_unix + last_unix) DIV 2")
    period = F.col("period_s")
    phase = (midpoint - F.col("day") * times.DAY - F.col("node_s")) / period
    # There is at most one row per calendar day, so an unpartitioned window is safe.
    day_window = Window.orderBy("day")
    changes_df = fits_df.select(
        "day",
        F.lag(midpoint).over(day_window).alias("earliest_unix"),
        midpoint.alias("latest_unix"),
        F.lag(period).over(day_window).alias("period_before_s"),
        period.alias("period_after_s"),
        (phase - F.lag(phase).over(day_window)).alias("phase_shift"),
    )

    period_before = F.col("period_before_s")
    period_after = F.col("period_after_s")
    elapsed = F.expr("latest_unix - earliest_unix")
    gain = F.col("period_gain_s")
    # Burns only increase the period, so the lowest rates of change reflect drag alone.
    drift_rate = F.percentile((period_after - period_before) / elapsed, 0.25).over(
        Window.partitionBy()
    )
    reversal = F.least(
        F.lag(gain).over(day_window), F.lead(gain).over(day_window), F.lit(0.0)
    )
    burns_df = (
        changes_df.withColumn("drift_s", F.least(drift_rate, F.lit(0.0)) * elapsed)
        .withColumn("period_gain_s", period_after - period_before - F.col("drift_s"))
        .withColumn("lasting_gain_s", gain + reversal)
        .where(F.col("lasting_gain_s") >= min_gain_s)
    )

    # The phase is only known modulo one orbit; use the lag closest to that of a mid-interval burn.
    orbits_without_burn = elapsed / (period_before + F.col("drift_s") / 2)
    max_lag = orbits_without_burn - elapsed / (period_after - F.col("drift_s") / 2)
    lag_offset = orbits_without_burn - F.col("phase_shift") - max_lag / 2
    post_burn_fraction = 0.5 + (lag_offset - F.rint(lag_offset)) / max_lag
    seconds_since_burn = (clamp(post_burn_fraction, 0, 1) * elapsed).cast("long")
    return burns_df.select(
        (F.col("latest_unix") - seconds_since_burn).alias("manoeuvre_unix"),
        "earliest_unix",
        "latest_unix",
        "period_before_s",
        "period_after_s",
        "period_gain_s",
    )


def _fit_daily_orbits(positions: DataFrame, min_readings: int) -> DataFrame:
    def fit_day(pdf: pd.DataFrame) -> pd.DataFrame:
        if len(pdf) < min_readings:
            return pd.DataFrame()
        pdf = pdf.sort_values("timestamp_unix")
        timestamps = pdf["timestamp_unix"].to_numpy()
        fit = _DailyTrack(
            (timestamps % times.DAY).astype(float), pdf["latitude"].to_numpy()
        ).fit()
        return pd.DataFrame(
            [(pdf["day"].iat[0], len(pdf), *fit, timestamps[0], timestamps[-1])]
        )

    readings_df = positions.where(geo.is_latitude(F.col("latitude"))).select(
        times.epoch_day(F.col("timestamp_unix")).alias("day"),
        "timestamp_unix",
        F.col("latitude").cast("double"),
    )
    # Fitting is CPU-heavy relative to the data size, so AQE must not coalesce these partitions.
    repartitioned_df = readings_df.repartition(
        get_shuffle_partitions(positions.sparkSession), "day"
    )
    return repartitioned_df.groupBy("day").applyInPandas(fit_day, _FIT_SCHEMA)


@dataclass(frozen=True)
class _DailyTrack:
    """One day's latitudes. A sinusoid ``(a, b, rate)`` is a sin(rate t) + b cos(rate t)."""

    seconds: np.ndarray
    latitudes: np.ndarray

    def fit(self) -> tuple[float, float, float, float]:
        """Return the period, inclination, node time and median error, using random restarts.

        Each start is sampled from, scored on and refined on all of the day's readings. The search
        stops early once a fit is good enough.
        """
        rng = np.random.default_rng(0)
        fits = []
        while len(fits) < _MAX_STARTS and not (fits and fits[-1][0] <= _GOOD_FIT_DEG):
            fits.append(self._refine(*self._start(rng)))
        error, a, b, rate = self._refine(*min(fits)[1:])
        period = np.clip(2 * np.pi / rate, *PERIOD_RANGE_S)
        inclination = np.degrees(np.arcsin(min(np.hypot(a, b), 1)))
        return period, inclination, (np.arctan2(-b, a) / rate + period) % period, error

    def _errors(self, a: np.ndarray, b: np.ndarray, rate: np.ndarray) -> np.ndarray:
        sin_lat = np.clip(
            np.hypot(a, b) * np.sin(rate * self.seconds + np.arctan2(b, a)), -1, 1
        )
        return np.abs(np.degrees(np.arcsin(sin_lat)) - self.latitudes)

    def _scored(self, a: float, b: float, rate: float) -> _SinusoidFit:
        return np.median(self._errors(a, b, rate)), a, b, rate

    def _start(self, rng: np.random.Generator) -> np.ndarray:
        """Fit a sinusoid to two random readings for each candidate period and return the best."""
        pair = rng.choice(len(self.seconds), 2, replace=False)
        bases = _sinusoid_basis(self.seconds[pair], _CANDIDATE_RATES[:, None])
        amplitudes = np.linalg.pinv(bases) @ np.sin(np.radians(self.latitudes[pair]))
        candidates = np.column_stack([amplitudes, _CANDIDATE_RATES])
        errors = self._errors(*candidates.T[:, :, None])
        return candidates[np.median(errors, axis=1).argmin()]

    def _refine(self, a: float, b: float, rate: float) -> _SinusoidFit:
        """Run Gauss-Newton on the lowest-error half of the readings and return the best fit."""
        fits = [self._scored(a, b, rate)]
        for _ in range(_REFINEMENT_ITERATIONS):
            inliers = np.argsort(self._errors(a, b, rate))[: len(self.seconds) // 2 + 1]
            seconds = self.seconds[inliers]
            sin_lat = np.sin(np.radians(self.latitudes[inliers]))
            basis = _sinusoid_basis(seconds, rate)
            jacobian = np.column_stack([basis, seconds * (basis @ (-b, a))])
            rate += np.linalg.lstsq(jacobian, sin_lat - basis @ (a, b), rcond=None)[0][
                2
            ]
            rate = np.clip(rate, _CANDIDATE_RATES[-1], _CANDIDATE_RATES[0])
            amplitudes = np.linalg.lstsq(
                _sinusoid_basis(seconds, rate), sin_lat, rcond=None
            )[0]
            a, b = amplitudes / max(np.hypot(*amplitudes), 1)
            fits.append(self._scored(a, b, rate))
        return min(fits)


def _sinusoid_basis(seconds: np.ndarray, rate: float | np.ndarray) -> np.ndarray:
    return np.stack([np.sin(rate * seconds), np.cos(rate * seconds)], axis=-1)
