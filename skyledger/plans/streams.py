"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.datasets import APPROACHES, DATASETS, POSITIONS, Dataset
from skyledger.jobs.report import read_digest
from skyledger.plans.workspace import Workspace
from skyledger.sources.clean_csv import stream_staged_csv
from skyledger.sources.landing import stream_documents
from skyledger.storage import FILES_PER_BATCH
from skyledger.streaming import alerts, loading, monitors


def stream_ingest_positions(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Flatten position documents as they arrive and return the raw table."""
    return _ingest_and_read(spark, snapshot_dir, POSITIONS)


def stream_ingest_feeds(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Flatten feed entries as the feeds arrive and return the raw table."""
    return _ingest_and_read(spark, snapshot_dir, APPROACHES).select(
        "file_name",
        "date_key",
        "entry_no",
        "object_id",
        "name",
        "hazard_text",
        "velocity_text",
        "distance_text",
        "ingestion_ts",
    )


def stream_append_positions(
    spark: SparkSession,
    snapshot_dir: str,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Stream landed documents into the curated positions table and return it."""
    return _append_and_read(spark, snapshot_dir, POSITIONS, files_per_batch)


def stream_append_approaches(
    spark: SparkSession,
    snapshot_dir: str,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Stream landed feeds into the curated approaches table and return it."""
    return _append_and_read(spark, snapshot_dir, APPROACHES, files_per_batch)


def stream_refresh_report(
    spark: SparkSession,
    snapshot_dir: str,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Refresh the report as staged rows stream into the tables, and return its digest."""
    workspace = Workspace(spark, snapshot_dir).restore(staged=DATASETS, tables=DATASETS)
    staged_streams = {
        dataset: stream_staged_csv(
            spark, workspace.staged_path(dataset), dataset, files_per_batch
        )
        for dataset in DATASETS
    }
    query = loading.refresh_report(
        staged_streams, workspace.tables_dir, workspace.output_dir, workspace.stream_run
    )
    query.awaitTermination()
    return read_digest(spark, workspace.output_dir)


def stream_hourly_positions(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return running counts of documents and distinct readings per hourly window."""
    workspace = Workspace(spark, snapshot_dir).restore(documents=(POSITIONS,))
    documents = stream_documents(spark, workspace.data_dir, POSITIONS)
    monitors.aggregate_hourly(
        documents, workspace.output_dir, workspace.stream_run
    ).awaitTermination()
    return monitors.hours_table(spark, workspace.output_dir).read()


def stream_tracking_sessions(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return continuous tracking sessions, merging them when late-arriving readings close a gap."""
    workspace = Workspace(spark, snapshot_dir).restore(documents=(POSITIONS,))
    documents = stream_documents(spark, workspace.data_dir, POSITIONS)
    monitors.track_sessions(
        documents, workspace.output_dir, workspace.stream_run
    ).awaitTermination()
    return monitors.sessions_table(spark, workspace.output_dir).read()


def stream_hazard_alerts(
    spark: SparkSession,
    snapshot_dir: str,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Return an alert for each new hazardous object and each closer approach forecast for it."""
    workspace = Workspace(spark, snapshot_dir).restore(staged=(APPROACHES,))
    staged_stream = stream_staged_csv(
        spark, workspace.staged_path(APPROACHES), APPROACHES, files_per_batch
    )
    alerts.emit_alerts(
        staged_stream, workspace.output_dir, workspace.stream_run
    ).awaitTermination()
    return alerts.read_alerts(spark, workspace.output_dir)


def stream_run_readiness(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the runs for which both extracts have succeeded."""
    workspace = Workspace(spark, snapshot_dir)
    responses = workspace.snapshot.stream_responses()
    monitors.track_ready_runs(
        responses, workspace.output_dir, workspace.stream_run
    ).awaitTermination()
    return monitors.ready_runs_table(spark, workspace.output_dir).read()


def _ingest_and_read(
    spark: SparkSession, snapshot_dir: str, dataset: Dataset
) -> DataFrame:
    workspace = Workspace(spark, snapshot_dir).restore(documents=(dataset,))
    documents = stream_documents(spark, workspace.data_dir, dataset)
    loading.ingest_raw(
        documents, workspace.output_dir, dataset, workspace.stream_run
    ).awaitTermination()
    return spark.read.parquet(workspace.output_dir)


def _append_and_read(
    spark: SparkSession,
    snapshot_dir: str,
    dataset: Dataset,
    files_per_batch: int | None,
) -> DataFrame:
    workspace = Workspace(spark, snapshot_dir).restore(
        documents=(dataset,), tables=(dataset,)
    )
    documents = stream_documents(spark, workspace.data_dir, dataset, files_per_batch)
    loading.append_new_rows(
        documents, workspace.tables_dir, dataset, workspace.stream_run
    ).awaitTermination()
    return workspace.read_table(dataset)
