"""Queries that run the extract and transform jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.datasets import APPROACHES, DATASETS, POSITIONS, Dataset
from skyledger.jobs import extract, maintenance, transform
from skyledger.plans.workspace import Workspace
from skyledger.session import ensure_min_partitions
from skyledger.sources.clean_csv import read_clean_csv, write_clean_csv
from skyledger.sources.services import feed_service
from skyledger.sources.snapshot import Snapshot
from skyledger.transforms.conforming import blanks_as_null
from skyledger.transforms.responses import listed_approaches

FEED_URL_SETTING = "spark.skyledger.feed.url"


def land_position_documents(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Write successful position responses to the landing directory and list its contents."""
    workspace = Workspace(spark, snapshot_dir)
    extract.land_responses(
        workspace.snapshot.responses(), workspace.data_dir, POSITIONS
    )
    return extract.landed_positions(spark, workspace.data_dir)


def land_approach_feeds(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Write successful feed responses to the landing directory and list its contents."""
    workspace = Workspace(spark, snapshot_dir)
    extract.land_responses(
        workspace.snapshot.responses(), workspace.data_dir, APPROACHES
    )
    return extract.landed_feeds(spark, workspace.data_dir)


def extract_past_runs(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Replay each recorded request, land its first success in three attempts, and return the outcomes."""
    workspace = Workspace(spark, snapshot_dir)
    return extract.replay_requests(workspace.snapshot.responses(), workspace.data_dir)


def classify_responses(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Classify each response as valid or invalid with a reason, and quarantine the invalid ones."""
    workspace = Workspace(spark, snapshot_dir)
    return extract.quarantine_responses(
        workspace.snapshot.responses(), workspace.output_dir
    )


def parse_feed_payloads(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Parse every close approach in the feed responses, not just the first per object."""
    return listed_approaches(Snapshot(spark, snapshot_dir).responses())


def fetch_feed_windows(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Backfill missing feed windows, or only plan the backfill if no feed URL is configured."""
    workspace = Workspace(spark, snapshot_dir)
    url = spark.conf.get(FEED_URL_SETTING, None)
    service = feed_service(url) if url else None
    return extract.backfill_feeds(
        workspace.snapshot.documents(APPROACHES), service, workspace.data_dir
    )


def clean_positions(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Clean the landed position documents, write them to CSV and read the result back."""
    positions_df = _clean_and_read(spark, snapshot_dir, POSITIONS)
    return positions_df.withColumn(
        "timestamp_unix", F.col("timestamp_unix").cast("long")
    )


def clean_approaches(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Clean the landed feeds, write them to CSV and read the result back."""
    return _clean_and_read(spark, snapshot_dir, APPROACHES)


def transform_run(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Clean both datasets in one run and return a row count reconciliation."""
    workspace = Workspace(spark, snapshot_dir).restore(documents=DATASETS)
    return transform.clean_documents(spark, workspace.data_dir)


def clean_csv_round_trip(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Write the staged approaches as clean CSV and read them back."""
    workspace = Workspace(spark, snapshot_dir)
    staged_df = ensure_min_partitions(
        workspace.snapshot.staged(APPROACHES).select(*APPROACHES.clean_columns)
    )
    write_clean_csv(blanks_as_null(staged_df), workspace.output_dir, APPROACHES)
    return read_clean_csv(spark, workspace.output_dir, APPROACHES)


def compact_landing(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compact the landed documents into a daily archive and return its manifest."""
    workspace = Workspace(spark, snapshot_dir).restore(documents=DATASETS)
    maintenance.archive_landing(spark, workspace.data_dir, workspace.output_dir)
    return maintenance.landing_manifest(spark, workspace.output_dir)


def _clean_and_read(
    spark: SparkSession, snapshot_dir: str, dataset: Dataset
) -> DataFrame:
    workspace = Workspace(spark, snapshot_dir).restore(documents=(dataset,))
    return read_clean_csv(
        spark, transform.clean_dataset(spark, workspace.data_dir, dataset), dataset
    )
