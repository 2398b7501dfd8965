"""Forecasts of the station's position one polling interval ahead.

In an inertial frame the station moves along a great circle at constant speed, so any two readings
determine its motion. Each reading in the first half of a window is paired with one in the second
half. The forecast is the median of the pairs' extrapolations, which makes it robust to outliers.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.analyses.track import filter_valid_coordinates
from skyledger.functions.times import HOUR
from skyledger.operators.day_blocks import assign_day_blocks

_EARTH_ROTATION_RATE = 2 * np.pi / 86164.1
_NOMINAL_RATE = 2 * np.pi / 5580
_MIN_READINGS = 10
_PAIRS_PER_BATCH = 200_000

_SCHEMA = "timestamp_unix long, predicted_latitude double, predicted_longitude double"


def forecast_positions(
    positions: DataFrame, from_unix: int, horizon_s: int = HOUR
) -> DataFrame:
    """Predict the position at each reading from ``from_unix`` onwards.

    Each prediction uses the readings one to two horizons earlier and requires at least ten of them.
    """

    def forecast_day(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("timestamp_unix")
        timestamps = pdf["timestamp_unix"].to_numpy()
        window_starts = np.searchsorted(
            timestamps, timestamps - 2 * horizon_s, side="left"
        )
        window_sizes = (
            np.searchsorted(timestamps, timestamps - horizon_s, side="right")
            - window_starts
        )
        is_target = ~pdf["is_margin"].to_numpy() & (timestamps >= from_unix)
        mask = is_target & (window_sizes >= _MIN_READINGS)
        target_times = timestamps[mask]
        window_starts = window_starts[mask]
        window_sizes = window_sizes[mask]
        vectors = _ground_to_inertial(
            timestamps, pdf["latitude"].to_numpy(), pdf["longitude"].to_numpy()
        )
        predictions = np.empty((len(target_times), 3))
        for size in np.unique(window_sizes):
            indices = np.flatnonzero(window_sizes == size)
            for batch in np.array_split(
                indices, 1 + len(indices) * size // (2 * _PAIRS_PER_BATCH)
            ):
                earlier = window_starts[batch, None] + np.arange(size - size // 2)
                pairs = np.stack((earlier, earlier + size // 2))
                predictions[batch] = _extrapolate_positions(
                    timestamps[pairs], vectors[pairs], target_times[batch]
                )
        lat, lon = _inertial_to_ground(target_times, predictions)
        return pd.DataFrame(
            {
                "timestamp_unix": target_times,
                "predicted_latitude": lat,
                "predicted_longitude": lon,
            }
        )

    recent_df = filter_valid_coordinates(positions).where(
        F.col("timestamp_unix") >= from_unix - 2 * horizon_s
    )
    readings_df = recent_df.selectExpr(
        "timestamp_unix", "double(latitude)", "double(longitude)"
    )
    blocks_df = assign_day_blocks(readings_df, "timestamp_unix", 2 * horizon_s)
    return blocks_df.groupBy("block").applyInPandas(forecast_day, _SCHEMA)


def _ground_to_inertial(
    timestamps: np.ndarray, latitude: np.ndarray, longitude: np.ndarray
) -> np.ndarray:
    lat_rad = np.radians(latitude)
    lon_rad = np.radians(longitude) + _EARTH_ROTATION_RATE * timestamps
    return np.column_stack(
        [
            np.cos(lat_rad) * np.cos(lon_rad),
            np.cos(lat_rad) * np.sin(lon_rad),
            np.sin(lat_rad),
        ]
    )


def _inertial_to_ground(
    timestamps: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    x, y, z = vectors.T
    longitude = np.degrees(np.arctan2(y, x) - _EARTH_ROTATION_RATE * timestamps)
    return np.degrees(np.arctan2(z, np.hypot(x, y))), (longitude + 180) % 360 - 180


def _extrapolate_positions(
    timestamps: np.ndarray, vectors: np.ndarray, target_times: np.ndarray
) -> np.ndarray:
    """Extrapolate each pair of readings to its target time and return the median per target."""
    earlier, later = vectors
    elapsed = timestamps[1] - timestamps[0]
    tangent = np.cross(np.cross(earlier, later), later)
    # Flip the sign when the readings are more than half an orbit apart, to select the major arc.
    sine = np.linalg.norm(tangent, axis=2) * np.sign(np.sin(_NOMINAL_RATE * elapsed))
    swept_angle = np.arctan2(sine, (earlier * later).sum(axis=2)) % (2 * np.pi)
    forecast_angle = swept_angle / elapsed * (target_times[:, None] - timestamps[1])
    tangent_scale = np.divide(
        np.sin(forecast_angle), sine, out=np.zeros_like(forecast_angle), where=sine != 0
    )
    return np.median(
        later * np.cos(forecast_angle)[..., None] + tangent * tangent_scale[..., None],
        axis=1,
    )
