"""Queries that run a single job step in isolation to show its effect on the data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.analyses import standard
from skyledger.datasets import APPROACHES, POSITIONS, STAGED_ORDER, Dataset
from skyledger.jobs.extract import land_responses
from skyledger.jobs.load import first_fitting
from skyledger.operators.dedup import keep_first, filter_new_rows
from skyledger.plans.workspace import Workspace
from skyledger.sources.landing import read_documents
from skyledger.sources.snapshot import Snapshot
from skyledger.transforms import cleaning, responses
from skyledger.transforms.conforming import conform, fits


def parse_payloads(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Parse successful position response bodies without writing to the landing directory."""
    documents = responses.parse_payloads(
        Snapshot(spark, snapshot_dir).responses(), POSITIONS
    )
    typed_df = cleaning.parse_typed_rows(
        documents.withColumnRenamed("response_id", "file_name"), POSITIONS
    )
    return typed_df.selectExpr(
        "file_name AS response_id", "timestamp_unix", "latitude", "longitude", "message"
    )


def stamp_provenance(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the landing file name and ingestion metadata of each successful position response."""
    documents = responses.stamp_documents(
        Snapshot(spark, snapshot_dir).responses(), POSITIONS
    )
    metadata_cols = F.json_tuple("document", "_ingestion_ts", "_source").alias(
        "ingestion_ts", "source"
    )
    return documents.select("response_id", "file_name", metadata_cols)


def scan_position_docs(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Read position documents from a landing directory and flatten them."""
    return _scan_and_flatten(
        Workspace(spark, snapshot_dir).restore(documents=(POSITIONS,)), POSITIONS
    )


def scan_approach_feeds(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Read approach feeds from a landing directory and flatten their entries."""
    return _scan_and_flatten(
        Workspace(spark, snapshot_dir).restore(documents=(APPROACHES,)), APPROACHES
    )


def union_snapshots(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Land two batches and return all positions, including duplicate and incomplete rows."""
    workspace = Workspace(spark, snapshot_dir).restore(documents=(POSITIONS,))
    land_responses(workspace.snapshot.responses(), workspace.data_dir, POSITIONS)
    typed_df = cleaning.parse_typed_rows(
        read_documents(spark, workspace.data_dir, POSITIONS), POSITIONS
    )
    return typed_df.select(
        "file_name", "timestamp_unix", "latitude", "longitude", "is_complete"
    )


def flatten_positions(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Flatten each position document into one row of raw strings."""
    return cleaning.flatten_positions(
        Snapshot(spark, snapshot_dir).documents(POSITIONS)
    )


def explode_feed(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Explode feeds into one row per entry, with its object ID and arrival-order columns."""
    feeds = Snapshot(spark, snapshot_dir).documents(APPROACHES)
    return cleaning.explode_feed_entries(feeds, "file_name").selectExpr(
        "file_name", "date_no", "date_key", "entry_no", "entry.id AS object_id"
    )


def flatten_approaches(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Flatten each feed entry into one row of raw strings."""
    return cleaning.flatten_approaches(
        Snapshot(spark, snapshot_dir).documents(APPROACHES)
    )


def require_position_fields(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Keep flattened positions that have a timestamp and both coordinates, even if unparseable."""
    return flatten_positions(spark, snapshot_dir).filter(
        cleaning.CLEANING_SPECS[POSITIONS].is_complete
    )


def require_approach_fields(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Keep flattened entries that have an ID, a distance and a velocity, even if unparseable."""
    return flatten_approaches(spark, snapshot_dir).filter(
        cleaning.CLEANING_SPECS[APPROACHES].is_complete
    )


def dedup_positions(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Deduplicate staged positions, keeping the first valid row for each second."""
    return first_fitting(
        Snapshot(spark, snapshot_dir).staged(POSITIONS), STAGED_ORDER, POSITIONS
    )


def dedup_approaches(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Keep the first staged row per object and date, with the number of rows sharing that key."""
    staged = Snapshot(spark, snapshot_dir).staged(APPROACHES)
    return keep_first(staged, APPROACHES.key, STAGED_ORDER, count_as="copies")


def conform_to_table(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Cast valid staged approaches to the curated table's schema."""
    staged = Snapshot(spark, snapshot_dir).staged(APPROACHES)
    return conform(staged.filter(fits(APPROACHES)), APPROACHES, keep=STAGED_ORDER)


def unseen_rows(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the new approaches that loading the staged rows would insert."""
    snapshot = Snapshot(spark, snapshot_dir)
    deduped_df = first_fitting(snapshot.staged(APPROACHES), STAGED_ORDER, APPROACHES)
    return conform(
        filter_new_rows(deduped_df, snapshot.stored(APPROACHES), APPROACHES.key),
        APPROACHES,
    )


def scan_curated(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Write the stored approaches to a new curated table and read them back."""
    return (
        Workspace(spark, snapshot_dir)
        .restore(tables=(APPROACHES,))
        .read_table(APPROACHES)
    )


def rename_columns(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the stored approaches with warehouse column names."""
    stored = Snapshot(spark, snapshot_dir).stored(APPROACHES)
    return stored.withColumnsRenamed(APPROACHES.to_warehouse_names)


def hazardous_only(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the stored approaches flagged as potentially hazardous."""
    return standard.filter_hazardous(Snapshot(spark, snapshot_dir).stored(APPROACHES))


def ordered_result(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Sort all stored approaches by miss distance, as the report does to select the closest."""
    return standard.sort_by_miss_distance(
        Snapshot(spark, snapshot_dir).stored(APPROACHES)
    )


def _scan_and_flatten(workspace: Workspace, dataset: Dataset) -> DataFrame:
    return cleaning.CLEANING_SPECS[dataset].flatten(
        read_documents(workspace.spark, workspace.data_dir, dataset)
    )
