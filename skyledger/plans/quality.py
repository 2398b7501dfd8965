"""Data quality queries for API responses, landed documents and curated tables."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.analyses import source_quality, table_quality
from skyledger.datasets import APPROACHES, POSITIONS
from skyledger.sources.snapshot import Snapshot


def fetch_reliability(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count runs per feed and day that succeeded on the first attempt, succeeded on retry, or failed."""
    return source_quality.fetch_reliability(Snapshot(spark, snapshot_dir).responses())


def payload_field_drift(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report schema drift: top-level payload fields, their JSON types and when each was first seen."""
    return source_quality.payload_field_drift(Snapshot(spark, snapshot_dir).responses())


def feed_count_check(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compare each feed's declared entry count with its actual count."""
    return source_quality.feed_count_check(
        Snapshot(spark, snapshot_dir).documents(APPROACHES)
    )


def raw_field_profile(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Profile each numeric document field for missing values, unparseable values and range."""
    snapshot = Snapshot(spark, snapshot_dir)
    return source_quality.raw_field_profile(
        snapshot.documents(POSITIONS), snapshot.documents(APPROACHES)
    )


def conflicting_readings(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find timestamps, to the second, with conflicting positions in the landed documents."""
    return source_quality.conflicting_readings(
        Snapshot(spark, snapshot_dir).documents(POSITIONS)
    )


def feed_overlap(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Measure how much of each feed is new and how much duplicates earlier feeds."""
    return source_quality.feed_overlap(
        Snapshot(spark, snapshot_dir).documents(APPROACHES)
    )


def withdrawn_approaches(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find approaches that are missing from later feeds covering the same date."""
    return source_quality.withdrawn_approaches(
        Snapshot(spark, snapshot_dir).documents(APPROACHES)
    )


def ingestion_lag(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Summarize the ingestion lag of position readings per day."""
    return table_quality.ingestion_lag(Snapshot(spark, snapshot_dir).stored(POSITIONS))


def landed_vs_stored(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Reconcile landed position documents with the curated table at one-second granularity."""
    snapshot = Snapshot(spark, snapshot_dir)
    return table_quality.landed_vs_stored(
        snapshot.documents(POSITIONS), snapshot.stored(POSITIONS)
    )


def stored_position_checks(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find stored positions with out-of-range coordinates or inconsistent fields."""
    return table_quality.stored_position_checks(
        Snapshot(spark, snapshot_dir).stored(POSITIONS)
    )


def stored_approach_checks(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find stored approaches that have a suspect time, measurement or flag, or were recorded late."""
    return table_quality.stored_approach_checks(
        Snapshot(spark, snapshot_dir).stored(APPROACHES)
    )


def missed_hours(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find gaps in the hourly position readings."""
    return table_quality.missed_hours(Snapshot(spark, snapshot_dir).stored(POSITIONS))
