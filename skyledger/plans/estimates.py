"""Queries that compute estimates from sketches or models of the approach data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.analyses import estimates
from skyledger.datasets import APPROACHES
from skyledger.models import clusters, measures, risk
from skyledger.plans.workspace import Workspace
from skyledger.sources.snapshot import Snapshot

HAZARDS_SCORED_FROM = date(2026, 1, 1)
REVISIONS_SCORED_FROM = date(2026, 7, 1)


def approx_distinct_objects(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Estimate the number of distinct objects listed per month, per year and overall."""
    workspace = Workspace(spark, snapshot_dir)
    estimates.save_object_sketches(
        workspace.snapshot.staged(APPROACHES), workspace.output_dir
    )
    return estimates.distinct_objects(spark, workspace.output_dir)


def approx_velocity_quantiles(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Estimate velocity percentiles by year and hazard flag."""
    return estimates.velocity_quantiles(
        Snapshot(spark, snapshot_dir).stored(APPROACHES)
    )


def approx_frequent_objects(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find the most frequent objects (heavy hitters) in the staged batches."""
    return estimates.frequent_objects(Snapshot(spark, snapshot_dir).staged(APPROACHES))


def approx_stored_key_screen(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Identify staged keys that are definitely new, using a Bloom filter of the stored keys."""
    workspace = Workspace(spark, snapshot_dir)
    estimates.save_key_bloom_filter(
        workspace.snapshot.stored(APPROACHES), workspace.output_dir
    )
    return estimates.probe_key_bloom_filter(
        workspace.snapshot.staged(APPROACHES), workspace.output_dir
    )


def approach_clusters(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Group approaches into six clusters by distance, velocity and magnitude."""
    return clusters.cluster_approaches(Snapshot(spark, snapshot_dir).stored(APPROACHES))


def hazard_classifier(
    spark: SparkSession, snapshot_dir: str, since: date = HAZARDS_SCORED_FROM
) -> DataFrame:
    """Train on older approaches and predict the probability that each newer one is hazardous."""
    return risk.predict_hazard_probabilities(
        Snapshot(spark, snapshot_dir).stored(APPROACHES), since
    )


def revision_predictor(
    spark: SparkSession, snapshot_dir: str, since: date = REVISIONS_SCORED_FROM
) -> DataFrame:
    """Predict the probability that each newer forecast will be revised, as of its first observation."""
    return risk.predict_revision_probabilities(
        Snapshot(spark, snapshot_dir).staged(APPROACHES), since
    )


def diameter_imputation(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the diameter for each approach, imputing missing values from magnitude."""
    return measures.fill_diameters(Snapshot(spark, snapshot_dir).stored(APPROACHES))


def unusual_approaches(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the top 100 outlier approaches by their combination of distance, velocity and size."""
    return measures.find_outlier_approaches(
        Snapshot(spark, snapshot_dir).stored(APPROACHES)
    )
