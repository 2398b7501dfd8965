"""Queries for the five standard analyses, their report, and the pipeline runs that produce it."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.analyses import standard
from skyledger.datasets import APPROACHES, DATASETS, POSITIONS, Dataset
from skyledger.jobs import full_run, report, warehouse
from skyledger.plans.workspace import Workspace
from skyledger.sources.snapshot import Snapshot


def positions_by_hour(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute the reading count and mean coordinates per UTC hour of day."""
    return standard.positions_by_hour(Snapshot(spark, snapshot_dir).stored(POSITIONS))


def closest_approaches(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the ten closest approaches to Earth."""
    return standard.closest_approaches(Snapshot(spark, snapshot_dir).stored(APPROACHES))


def monthly_distance(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute the approach count and the mean, minimum and maximum miss distance per month."""
    return standard.monthly_distance(Snapshot(spark, snapshot_dir).stored(APPROACHES))


def positions_by_quadrant(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute the reading count and bounding box per geographic quadrant."""
    return standard.positions_by_quadrant(
        Snapshot(spark, snapshot_dir).stored(POSITIONS)
    )


def hazard_ranking(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Rank all potentially hazardous approaches by velocity."""
    return standard.hazard_ranking(Snapshot(spark, snapshot_dir).stored(APPROACHES))


def analytics_report(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Write the JSON report of the five analyses and return its status table."""
    workspace = Workspace(spark, snapshot_dir)
    return report.write_report(spark, workspace.snapshot.stored, workspace.output_dir)


def warehouse_report(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Write the JSON report using warehouse naming and return all of its fields."""
    workspace = Workspace(spark, snapshot_dir)
    report.write_report(
        spark, workspace.snapshot.stored, workspace.output_dir, warehouse_names=True
    )
    return report.read_fields(spark, workspace.output_dir)


def report_with_missing_table(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Write the report with the positions table missing and return its status table."""
    workspace = Workspace(spark, snapshot_dir)

    def read_table(dataset: Dataset) -> DataFrame:
        return (
            workspace.read_table(dataset)
            if dataset is POSITIONS
            else workspace.snapshot.stored(dataset)
        )

    return report.write_report(spark, read_table, workspace.output_dir)


def analytics_sql_script(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Run the five analyses as SQL against the warehouse views and return the closest approaches."""
    workspace = Workspace(spark, snapshot_dir)
    warehouse.register_views(workspace.snapshot.stored)
    _, closest_df, *_ = warehouse.run_script(
        spark, warehouse.read_standard_script(), workspace.output_dir
    )
    return closest_df


def end_to_end(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Run the hourly job from landed documents to the report and return the report's digest."""
    workspace = Workspace(spark, snapshot_dir).restore(
        documents=DATASETS, tables=DATASETS
    )
    full_run.process_documents(
        spark, workspace.data_dir, workspace.tables_dir, workspace.output_dir
    )
    return report.read_digest(spark, workspace.output_dir)


def run_from_responses(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Run the full pipeline from responses to new tables and a report, and reconcile row counts."""
    workspace = Workspace(spark, snapshot_dir)
    responses_df = workspace.snapshot.responses()
    return full_run.process_responses(
        responses_df, workspace.data_dir, workspace.tables_dir, workspace.output_dir
    )
