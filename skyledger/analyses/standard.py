"""The five standard report analyses, computed from the curated tables.

All arithmetic is decimal and each metric is rounded once. Nulls sort as the largest value to match
the warehouse, and ties are broken by key so that results are deterministic.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.datasets import APPROACHES
from skyledger.functions import measures
from skyledger.functions.numbers import rounded_mean
from skyledger.functions.times import format_month
from skyledger.operators.ranking import rank_and_sort


def positions_by_hour(positions: DataFrame) -> DataFrame:
    """Compute row counts and arithmetic (not circular) mean coordinates per stored UTC hour."""
    mean_cols = (
        measures.reported_degrees(rounded_mean(F.col(axis), 4)).alias(f"mean_{axis}")
        for axis in ("latitude", "longitude")
    )
    hourly_stats = positions.groupBy("hour_utc").agg(
        F.count("*").alias("row_count"), *mean_cols
    )
    return hourly_stats.orderBy(F.asc_nulls_last("hour_utc"))


def sort_by_miss_distance(approaches: DataFrame) -> DataFrame:
    """Sort approaches by unrounded miss distance, nulls last."""
    return approaches.orderBy(F.asc_nulls_last("distance_km"), *APPROACHES.key)


def closest_approaches(
    approaches: DataFrame,
    limit: int = 10,
    labels: tuple[str, str] = measures.HAZARD_LABELS,
) -> DataFrame:
    """Return the closest approaches to Earth. An object may appear more than once."""
    closest = sort_by_miss_distance(approaches).limit(limit)
    return closest.select(
        "object_id",
        "name",
        measures.to_whole_km(F.col("distance_km")).alias("distance_km"),
        measures.reported_velocity(F.col("velocity_kms")).alias("velocity_kms"),
        measures.to_metres(F.col("diameter_km")).alias("diameter_m"),
        measures.hazard_label(F.col("is_hazardous"), labels).alias("hazard_label"),
        F.col("reference_date").cast("string"),
    )


def monthly_distance(approaches: DataFrame) -> DataFrame:
    """Compute the approach count and the mean, min and max non-null miss distance per month."""
    distance = F.col("distance_km")
    monthly_stats = approaches.groupBy(
        F.trunc("reference_date", "month").alias("month")
    ).agg(
        F.count("*").alias("row_count"),
        measures.to_whole_km(rounded_mean(distance, 0)).alias("mean_distance_km"),
        measures.to_whole_km(F.min(distance)).alias("min_distance_km"),
        measures.to_whole_km(F.max(distance)).alias("max_distance_km"),
    )
    return monthly_stats.withColumn("month", format_month(F.col("month"))).orderBy(
        "month"
    )


def positions_by_quadrant(positions: DataFrame) -> DataFrame:
    """Compute the row count and bounding box per stored quadrant, highest count first."""
    bbox_cols = (
        measures.reported_degrees(agg_func(axis)).alias(f"{prefix}_{axis}")
        for axis in ("latitude", "longitude")
        for prefix, agg_func in (("min", F.min), ("max", F.max))
    )
    quadrant_stats = positions.groupBy("quadrant").agg(
        F.count("*").alias("row_count"), *bbox_cols
    )
    return quadrant_stats.orderBy(F.desc("row_count"), F.asc_nulls_last("quadrant"))


def filter_hazardous(approaches: DataFrame) -> DataFrame:
    """Return the approaches that the source flags as potentially hazardous."""
    return approaches.filter(F.col("is_hazardous") == 1)


def hazard_ranking(approaches: DataFrame) -> DataFrame:
    """Rank all hazardous approaches by unrounded velocity, descending with nulls first."""
    # Stored velocities have 12 digits of precision, so casting to double preserves order and ties.
    sort_key = -F.coalesce(F.col("velocity_kms").cast("double"), F.lit(math.inf))
    ranked = rank_and_sort(
        filter_hazardous(approaches), sort_key, APPROACHES.key, "velocity_rank"
    )
    return ranked.select(
        "object_id",
        "name",
        measures.reported_velocity(F.col("velocity_kms")).alias("velocity_kms"),
        measures.to_lunar_distances(F.col("distance_km")).alias("lunar_distances"),
        measures.to_metres(F.col("diameter_km")).alias("diameter_m"),
        measures.reported_magnitude(F.col("magnitude")).alias("magnitude"),
        F.col("reference_date").cast("string"),
        "velocity_rank",
    )
