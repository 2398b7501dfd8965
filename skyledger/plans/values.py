"""Queries that return derived values alongside their source columns, for tracing lineage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.datasets import APPROACHES
from skyledger.functions import measures, times
from skyledger.plans.steps import flatten_approaches, flatten_positions
from skyledger.sources.snapshot import Snapshot
from skyledger.transforms.cleaning import (
    CLEANING_SPECS,
    derive_approaches,
    derive_positions,
    explode_feed_days,
)


def coerce_numeric(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each document's coordinates as raw strings and parsed numbers."""
    return _select_positions(
        spark, snapshot_dir, "latitude_text", "latitude", "longitude_text", "longitude"
    )


def epoch_to_utc(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each document's epoch time as a raw string, Unix seconds and a UTC timestamp."""
    return _select_positions(
        spark, snapshot_dir, "timestamp_text", "timestamp_unix", "timestamp_utc"
    )


def utc_hour(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each document's Unix timestamp and UTC hour of day."""
    return _select_positions(spark, snapshot_dir, "timestamp_unix", "hour_utc")


def quadrant(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each document's coordinates and their quadrant."""
    return _select_positions(spark, snapshot_dir, "latitude", "longitude", "quadrant")


def coerce_date(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each feed's date keys and their parsed dates."""
    feed_days = explode_feed_days(
        Snapshot(spark, snapshot_dir).documents(APPROACHES), "file_name"
    )
    return feed_days.select(
        "file_name",
        "date_key",
        times.parse_date(F.col("date_key")).alias("reference_date"),
    )


def first_approach(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the raw values of the first approach listed in each entry."""
    return _select_feed_entries(
        spark, snapshot_dir, "time_text", "velocity_text", "distance_text"
    )


def approach_time_or_date(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each entry's approach time, falling back to its date key when missing."""
    return _select_feed_entries(
        spark, snapshot_dir, "time_text", "date_key", "approach_time"
    )


def mean_diameter(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each entry's minimum and maximum diameter estimates and their mean."""
    return _select_feed_entries(
        spark, snapshot_dir, "diameter_min_text", "diameter_max_text", "diameter_km"
    )


def hazard_flag(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each entry's hazard flag as a raw string and a boolean."""
    return _select_feed_entries(spark, snapshot_dir, "hazard_text", "is_hazardous")


def hazard_label(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each stored hazard flag and its report label."""
    flags = _select_stored_approaches(spark, snapshot_dir, "is_hazardous")
    return flags.withColumn("hazard_label", measures.hazard_label(flags.is_hazardous))


def round_measures(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each stored distance, velocity and magnitude alongside its rounded report value."""
    unrounded = _select_stored_approaches(
        spark, snapshot_dir, "distance_km", "velocity_kms", "magnitude"
    )
    return unrounded.select(
        "*",
        measures.to_whole_km(unrounded.distance_km).alias("reported_km"),
        measures.reported_velocity(unrounded.velocity_kms).alias("reported_kms"),
        measures.reported_magnitude(unrounded.magnitude).alias("reported_magnitude"),
    )


def km_to_metres(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each stored diameter in kilometres and in metres."""
    diameters = _select_stored_approaches(spark, snapshot_dir, "diameter_km")
    return diameters.withColumn("diameter_m", measures.to_metres(diameters.diameter_km))


def km_to_lunar_distances(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each stored miss distance in kilometres and in lunar distances."""
    distances = _select_stored_approaches(spark, snapshot_dir, "distance_km")
    return distances.withColumn(
        "lunar_distances", measures.to_lunar_distances(distances.distance_km)
    )


def format_dates(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Format each response's fetch time for reports, partitions and file names."""
    fetch_date = times.utc_date(F.unix_seconds("fetched_at"))
    return (
        Snapshot(spark, snapshot_dir)
        .responses()
        .select(
            "response_id",
            "fetched_at",
            fetch_date.cast("string").alias("day"),
            times.format_month(fetch_date).alias("month"),
            times.batch_stamp(F.col("fetched_at")).alias("batch_stamp"),
        )
    )


def _select_positions(
    spark: SparkSession, snapshot_dir: str, *columns: str
) -> DataFrame:
    return derive_positions(flatten_positions(spark, snapshot_dir)).select(
        "file_name", *columns
    )


def _select_feed_entries(
    spark: SparkSession, snapshot_dir: str, *columns: str
) -> DataFrame:
    entries = derive_approaches(flatten_approaches(spark, snapshot_dir))
    return entries.select(*CLEANING_SPECS[APPROACHES].arrival, *columns)


def _select_stored_approaches(
    spark: SparkSession, snapshot_dir: str, *columns: str
) -> DataFrame:
    return (
        Snapshot(spark, snapshot_dir)
        .stored(APPROACHES)
        .select(*APPROACHES.key, *columns)
    )
