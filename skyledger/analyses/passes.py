"""The station's passes over ground sites."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.analyses.track import MAX_STEP_S, filter_valid_coordinates
from skyledger.functions import geo, times
from skyledger.operators.lookup import Lookup

RANGE_KM = 1500.0

_SITE_COLUMNS = ("site_latitude", "site_longitude")
_CELL_COLUMNS = ("cell_x", "cell_y", "cell_z")
# Tolerance in Earth radii, so rounding error cannot drop a reading at the range boundary.
_EPSILON = 1e-9


def station_passes(
    positions: DataFrame,
    sites: DataFrame,
    range_km: float = RANGE_KM,
    max_gap_s: int = MAX_STEP_S,
) -> DataFrame:
    """Return each pass over a site, with its nearest point and the gap since the previous pass.

    ``sites`` has ``site_latitude`` and ``site_longitude``. Sites are deduplicated, and those with
    invalid coordinates are ignored. Readings within ``range_km`` of a site, including spikes, are
    sessionized into passes; a gap longer than ``max_gap_s`` starts a new pass.

    Readings are merged per site and day first. The second merge, across midnight, then handles at
    most one interval per site and gap, regardless of the number of readings.
    """
    if range_km < 0:
        raise ValueError("range_km must not be negative")
    timestamp = F.col("timestamp_unix")
    point_intervals = _join_sites_in_range(positions, sites, range_km).select(
        *_SITE_COLUMNS,
        times.epoch_day(timestamp).alias("day"),
        timestamp.alias("start_unix"),
        timestamp.alias("end_unix"),
        F.lit(1).alias("readings"),
        F.struct("distance_km", timestamp).alias("nearest"),
    )
    daily_intervals = _merge_intervals(
        point_intervals, max_gap_s, *_SITE_COLUMNS, "day"
    )
    return _merge_intervals(daily_intervals, max_gap_s, *_SITE_COLUMNS).select(
        *_SITE_COLUMNS,
        "start_unix",
        "end_unix",
        (F.col("end_unix") - F.col("start_unix")).alias("duration_s"),
        "readings",
        F.col("nearest.distance_km").alias("nearest_km"),
        F.col("nearest.timestamp_unix").alias("nearest_unix"),
        "wait_s",
    )


def _join_sites_in_range(
    positions: DataFrame, sites: DataFrame, range_km: float
) -> DataFrame:
    """Spatially join each reading to every site within ``range_km``, adding ``distance_km``.

    The join key is a cell in a 3D grid, with cells as wide as the range. Each site is replicated to
    its neighbouring cells. Unlike a latitude/longitude grid, this has no discontinuity at the poles
    or the antimeridian.
    """
    width = 2 * math.sin(min(range_km / geo.EARTH_RADIUS_KM, math.pi) / 2) + _EPSILON
    latitude, longitude = map(F.col, _SITE_COLUMNS)
    site = F.struct(latitude.alias("latitude"), longitude.alias("longitude"))
    reading = F.struct("latitude", "longitude")

    cells = sites.select(*_SITE_COLUMNS).filter(
        geo.is_latitude(latitude) & geo.is_longitude(longitude)
    )
    cells = cells.distinct()
    for name, axis in zip(_CELL_COLUMNS, geo.unit_vector(site)):
        cell_indices = F.sequence(F.floor(axis / width) - 1, F.floor(axis / width) + 1)
        cells = cells.withColumn(name, F.explode(cell_indices))
    readings = filter_valid_coordinates(positions).withColumns(
        {
            name: F.floor(axis / width)
            for name, axis in zip(_CELL_COLUMNS, geo.unit_vector(reading))
        }
    )
    candidates = Lookup(cells, _CELL_COLUMNS).join(readings)
    with_distance = candidates.withColumn(
        "distance_km", geo.great_circle_km(site, reading)
    )
    return with_distance.filter(F.col("distance_km") <= range_km)


def _merge_intervals(
    intervals: DataFrame, max_gap_s: int, *group_cols: str
) -> DataFrame:
    """Merge intervals at most ``max_gap_s`` apart within each group.

    ``wait_s`` is the gap preceding each merged interval.
    """
    window = Window.partitionBy(*group_cols).orderBy("start_unix")
    return (
        intervals.withColumn(
            "gap_s", F.col("start_unix") - F.lag("end_unix").over(window)
        )
        .withColumn("wait_s", F.when(F.col("gap_s") > max_gap_s, F.col("gap_s")))
        .withColumn("number", F.count("wait_s").over(window))
        .groupBy(*group_cols, "number")
        .agg(
            F.min("start_unix").alias("start_unix"),
            F.max("end_unix").alias("end_unix"),
            F.sum("readings").alias("readings"),
            F.min("nearest").alias("nearest"),
            F.max("wait_s").alias("wait_s"),
        )
    )
