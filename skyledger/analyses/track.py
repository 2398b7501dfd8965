"""Analyses of the ISS ground track.

Positions form a single time series with no natural partition key. There is at most one per second,
so the work is partitioned by day, which holds at most 86,400 positions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import geo, times
from skyledger.operators.day_blocks import assign_day_blocks
from skyledger.operators.runs import merge_runs
from skyledger.operators.sequences import Sequences, lead, lag

# Maximum interval (step) between consecutive readings. Longer gaps are treated as outages.
MAX_STEP_S = 600

_MICRODEGREES_PER_DEGREE = 1_000_000


def filter_valid_coordinates(positions: DataFrame) -> DataFrame:
    """Return the timestamp and coordinates of readings whose coordinates are in range."""
    is_valid = geo.is_latitude(F.col("latitude")) & geo.is_longitude(F.col("longitude"))
    return positions.filter(is_valid).select("timestamp_unix", "latitude", "longitude")


def daily_ground_track(positions: DataFrame) -> DataFrame:
    """Compute daily ground track distance and mean speed, excluding outages."""
    daily_stats = (
        _with_previous_reading(positions)
        .filter("step_s IS NOT NULL")
        .groupBy("block")
        .agg(
            F.count("*").alias("steps"),
            F.sum("step_s").alias("tracked_s"),
            F.sum(geo.great_circle_km(F.col("before"), _reading_struct())).alias(
                "distance_km"
            ),
        )
    )
    return daily_stats.select(
        times.date_from_epoch_day(F.col("block")).alias("track_date"),
        "steps",
        "tracked_s",
        "distance_km",
        F.expr("distance_km / tracked_s AS mean_speed_kms"),
    )


def position_spikes(positions: DataFrame, max_speed_kms: float = 10) -> DataFrame:
    """Find outlier readings whose inbound and outbound speeds both exceed the maximum speed."""

    def speed_kms(start: Column, end: Column) -> Column:
        return geo.great_circle_km(start, end) / (
            end["timestamp_unix"] - start["timestamp_unix"]
        )

    sequences = _partition_by_day(
        filter_valid_coordinates(positions), "timestamp_unix"
    ).with_running(before=lag(_reading_struct()), after=lead(_reading_struct()))
    return sequences.rows.select(
        "timestamp_unix",
        "latitude",
        "longitude",
        speed_kms(F.col("before"), _reading_struct()).alias("speed_in_kms"),
        speed_kms(_reading_struct(), F.col("after")).alias("speed_out_kms"),
    ).filter(
        (F.col("speed_in_kms") > max_speed_kms)
        & (F.col("speed_out_kms") > max_speed_kms)
    )


def equator_crossings(positions: DataFrame) -> DataFrame:
    """Find northbound equator crossings, which occur once per orbital period."""
    crossings = (
        _with_previous_reading(positions)
        .filter("step_s IS NOT NULL AND before.latitude < 0 AND latitude >= 0")
        .selectExpr(
            "before.timestamp_unix AS before_unix",
            "timestamp_unix AS after_unix",
            "step_s * double(-before.latitude) / double(latitude - before.latitude) AS offset_s",
        )
    )
    sequences = _partition_by_day(crossings, "before_unix").with_running(
        earlier=lag(F.struct("before_unix", "offset_s"))
    )
    return sequences.rows.selectExpr(
        *crossings.columns,
        "(before_unix - earlier.before_unix) + (offset_s - earlier.offset_s) AS since_previous_s",
    )


def quadrant_visits(positions: DataFrame) -> DataFrame:
    """Sessionize the track into visits that end on a change of stored quadrant or an outage."""
    intervals = positions.selectExpr(
        "timestamp_unix AS start_unix",
        "timestamp_unix AS end_unix",
        "quadrant AS label",
        "1 AS weight",
    )
    return merge_runs(intervals, MAX_STEP_S).selectExpr(
        "start_unix",
        "end_unix",
        "label AS quadrant",
        "end_unix - start_unix AS duration_s",
        "weight AS readings",
        "next_label AS next_quadrant",
    )


def coverage_grid(positions: DataFrame, cell_degrees: int = 5) -> DataFrame:
    """Compute the reading count and the longest gap between readings for each grid cell."""
    unix_ts = F.col("timestamp_unix")
    cell_cols = ("cell_latitude", "cell_longitude")

    def floor_to_grid(axis: str) -> Column:
        return (F.floor(F.col(axis).cast("double") / cell_degrees) * cell_degrees).cast(
            "int"
        )

    binned = filter_valid_coordinates(positions).select(
        unix_ts,
        F.least(floor_to_grid("latitude"), F.lit(90 - cell_degrees)).alias(
            "cell_latitude"
        ),
        (F.pmod(floor_to_grid("longitude") + 180, F.lit(360)) - 180).alias(
            "cell_longitude"
        ),
        times.epoch_day(unix_ts).alias("day"),
    )
    cell_day_window = Window.partitionBy(*cell_cols, "day").orderBy(unix_ts)
    daily_stats = (
        binned.withColumn("wait_s", unix_ts - F.lag(unix_ts).over(cell_day_window))
        .groupBy(*cell_cols, "day")
        .agg(
            F.count("*").alias("readings"),
            F.min(unix_ts).alias("first_unix"),
            F.max(unix_ts).alias("last_unix"),
            F.max("wait_s").alias("wait_s"),
        )
    )
    cell_window = Window.partitionBy(*cell_cols).orderBy("day")
    cross_day_gap = F.col("first_unix") - F.lag("last_unix").over(cell_window)
    return (
        daily_stats.withColumn("wait_s", F.greatest("wait_s", cross_day_gap))
        .groupBy(*cell_cols)
        .agg(
            F.sum("readings").alias("readings"),
            F.count("*").alias("days_seen"),
            F.max("last_unix").alias("last_unix"),
            F.max("wait_s").alias("longest_wait_s"),
        )
    )


def track_by_minute(positions: DataFrame) -> DataFrame:
    """Resample the track to whole minutes by linear interpolation, never across an outage.

    Longitude is interpolated along the shorter arc. It is computed in integer microdegrees so that
    rounding cannot put a point on the wrong side of the antimeridian.
    """
    unix_ts = F.col("timestamp_unix")
    step_s = F.coalesce("step_s", F.lit(1))
    first = F.floor((unix_ts - step_s) / times.MINUTE) + 1
    last = F.floor(unix_ts / times.MINUTE)

    def to_microdeg(col_name: str) -> Column:
        return F.rint(F.col(col_name).cast("double") * _MICRODEGREES_PER_DEGREE).cast(
            "long"
        )

    def wrap_angle(angle: Column, scale: Column) -> Column:
        return F.pmod(angle + scale * 180, scale * 360) - scale * 180

    dlat, dlon = (
        F.zeroifnull(to_microdeg(c) - to_microdeg(f"before.{c}"))
        for c in ("latitude", "longitude")
    )
    minutes = (
        _with_previous_reading(positions)
        .filter(first <= last)
        .withColumns(
            {"north": dlat, "east": wrap_angle(dlon, F.lit(_MICRODEGREES_PER_DEGREE))}
        )
        .withColumn("minute", F.explode(F.sequence(first, last)))
    )
    minute_unix = F.col("minute") * times.MINUTE
    remaining_s = unix_ts - minute_unix
    scale = step_s * _MICRODEGREES_PER_DEGREE
    latitude = to_microdeg("latitude") * step_s - F.col("north") * remaining_s
    longitude = wrap_angle(
        to_microdeg("longitude") * step_s - F.col("east") * remaining_s, scale
    )
    return minutes.select(
        minute_unix.alias("minute_unix"),
        (latitude / scale).alias("latitude"),
        (longitude / scale).alias("longitude"),
        (remaining_s > 0).alias("interpolated"),
    )


def _reading_struct() -> Column:
    return F.struct("timestamp_unix", "latitude", "longitude")


def _partition_by_day(df: DataFrame, second: str) -> Sequences:
    return Sequences.split_by(df, [], [second], times.epoch_day(F.col(second)))


def _with_previous_reading(positions: DataFrame) -> DataFrame:
    """Add the day ``block``, previous reading (``before``) and ``step_s`` (null after outages)."""
    previous = F.lag(_reading_struct()).over(
        Window.partitionBy("block").orderBy("timestamp_unix")
    )
    elapsed = F.col("timestamp_unix") - F.col("before.timestamp_unix")
    return (
        assign_day_blocks(
            filter_valid_coordinates(positions), "timestamp_unix", MAX_STEP_S
        )
        .withColumn("before", previous)
        .filter("NOT is_margin")
        .withColumn("step_s", F.when(elapsed <= MAX_STEP_S, elapsed))
    )
