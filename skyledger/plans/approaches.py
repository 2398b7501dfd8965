"""Queries on close approaches, their objects and their forecasts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.analyses import approaches, encounters, forecasts, objects, records
from skyledger.datasets import APPROACHES, POSITIONS
from skyledger.sources.snapshot import Snapshot

RUN_DATE = date(2026, 5, 25)


def feed_window(
    spark: SparkSession, snapshot_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the stored approaches from ``run_date`` to seven days later."""
    return approaches.feed_window(
        Snapshot(spark, snapshot_dir).stored(APPROACHES), run_date
    )


def warning_time(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Summarize the lead time in days from first record to approach, by hazard flag."""
    return approaches.warning_lead_time(
        Snapshot(spark, snapshot_dir).stored(APPROACHES)
    )


def weekly_outlook(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Summarize the approaches in the feed window of every possible run date."""
    return approaches.weekly_outlook(Snapshot(spark, snapshot_dir).stored(APPROACHES))


def size_hazard_totals(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Aggregate approaches by year, size and hazard flag, including all subtotals."""
    return approaches.size_hazard_totals(
        Snapshot(spark, snapshot_dir).stored(APPROACHES)
    )


def monthly_distance_percentiles(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute exact miss distance percentiles per month, in lunar distances."""
    return approaches.monthly_distance_percentiles(
        Snapshot(spark, snapshot_dir).stored(APPROACHES)
    )


def closest_per_month(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the ten closest objects for each month."""
    return records.closest_per_month(Snapshot(spark, snapshot_dir).stored(APPROACHES))


def closest_since(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """For each hazardous approach, find the latest prior date with an approach at least as close."""
    return records.closest_since(Snapshot(spark, snapshot_dir).stored(APPROACHES))


def threat_frontier(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the approaches on the Pareto frontier of proximity, velocity and size."""
    return records.threat_pareto_frontier(
        Snapshot(spark, snapshot_dir).stored(APPROACHES)
    )


def station_at_approach(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Join each approach to the station's last known position as of the approach time."""
    snapshot = Snapshot(spark, snapshot_dir)
    return encounters.station_at_approach(
        snapshot.stored(APPROACHES), snapshot.stored(POSITIONS)
    )


def concurrent_approaches(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count the other approaches within one hour of each approach."""
    return encounters.concurrent_approaches(
        Snapshot(spark, snapshot_dir).stored(APPROACHES)
    )


def object_catalog(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Aggregate the stored approaches into one row per asteroid."""
    return objects.object_catalog(Snapshot(spark, snapshot_dir).stored(APPROACHES))


def return_intervals(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute the time between consecutive approaches of the same object."""
    return objects.return_intervals(Snapshot(spark, snapshot_dir).stored(APPROACHES))


def object_alias_groups(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Group the IDs that refer to the same asteroid, following ID and name changes transitively."""
    snapshot = Snapshot(spark, snapshot_dir)
    stored_df = snapshot.stored(APPROACHES).select("object_id", "name")
    return objects.object_alias_groups(
        stored_df.union(snapshot.staged(APPROACHES).select(*stored_df.columns))
    )


def forecast_revisions(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute the number and size of forecast revisions for each approach."""
    return forecasts.forecast_revisions(
        Snapshot(spark, snapshot_dir).staged(APPROACHES)
    )


def hazard_flag_changes(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return every change to an object's hazard flag in the source data."""
    return forecasts.hazard_flag_changes(
        Snapshot(spark, snapshot_dir).staged(APPROACHES)
    )


def forecast_error_by_lead(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute distance forecast error against the final value, by lead time in days."""
    return forecasts.forecast_error_by_lead(
        Snapshot(spark, snapshot_dir).staged(APPROACHES)
    )
