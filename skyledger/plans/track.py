"""Queries on the station's ground track and orbit."""

from collections.abc import Iterable
from datetime import datetime, timezone
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from skyledger.analyses import passes, track
from skyledger.datasets import POSITIONS
from skyledger.models import orbit
from skyledger.models.position_forecast import forecast_positions
from skyledger.session import create_small_df
from skyledger.sources.snapshot import Snapshot

FORECASTS_FROM = datetime(2026, 1, 1, tzinfo=timezone.utc)
# (latitude, longitude) pairs on a 20-degree grid, covering latitudes where the station is visible.
GROUND_SITES = tuple(product(range(-60, 61, 20), range(-180, 180, 20)))


def daily_ground_track(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the ground track distance and mean speed per day."""
    return track.daily_ground_track(Snapshot(spark, snapshot_dir).stored(POSITIONS))


def position_spikes(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return outlier readings that leave and rejoin the track faster than the station can move."""
    return track.position_spikes(Snapshot(spark, snapshot_dir).stored(POSITIONS))


def equator_crossings(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return northbound equator crossings and the intervals between them."""
    return track.equator_crossings(Snapshot(spark, snapshot_dir).stored(POSITIONS))


def quadrant_visits(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Group consecutive readings in the same quadrant into visits."""
    return track.quadrant_visits(Snapshot(spark, snapshot_dir).stored(POSITIONS))


def coverage_grid(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the reading count and longest gap between readings per five-degree grid cell."""
    return track.coverage_grid(Snapshot(spark, snapshot_dir).stored(POSITIONS))


def track_by_minute(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Resample the track to whole minutes without interpolating across outages."""
    return track.track_by_minute(Snapshot(spark, snapshot_dir).stored(POSITIONS))


def station_passes(
    spark: SparkSession,
    snapshot_dir: str,
    sites: Iterable[tuple[float, float]] = GROUND_SITES,
    range_km: float = passes.RANGE_KM,
) -> DataFrame:
    """Return each pass over a ground site, with its closest point and time since the prior pass."""
    sites_df = create_small_df(
        spark, sites, "site_latitude double, site_longitude double"
    )
    coordinate_type = POSITIONS.field("latitude").stored_type
    sites_df = sites_df.select(
        *(sites_df[name].cast(coordinate_type) for name in sites_df.columns)
    )
    return passes.station_passes(
        Snapshot(spark, snapshot_dir).stored(POSITIONS), sites_df, range_km
    )


def orbit_fit(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Estimate the orbital period and inclination for each day with enough observations."""
    return orbit.fit_orbits(Snapshot(spark, snapshot_dir).stored(POSITIONS))


def orbit_manoeuvres(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the times of orbit-raising manoeuvres."""
    return orbit.find_manoeuvres(Snapshot(spark, snapshot_dir).stored(POSITIONS))


def next_position_forecast(
    spark: SparkSession, snapshot_dir: str, since: datetime = FORECASTS_FROM
) -> DataFrame:
    """Predict each reading from ``since`` onwards, using readings at least an hour older."""
    positions = Snapshot(spark, snapshot_dir).stored(POSITIONS)
    return forecast_positions(positions, int(since.timestamp()))
