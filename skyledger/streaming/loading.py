"""Streaming jobs that load new rows into the raw and curated tables and refresh the report.

Rows are deduplicated against the curated table itself, so there is no growing state store and
replays are idempotent. Across batches, the first row loaded for a key is kept.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.datasets import Dataset
from skyledger.jobs.load import load_documents, load_staged
from skyledger.jobs.report import report_on_tables
from skyledger.session import map_concurrently
from skyledger.sources.tables import curated_table
from skyledger.streaming.running import StreamRunner
from skyledger.transforms.cleaning import CLEANING_SPECS


def ingest_raw(
    documents: DataFrame, path: str, dataset: Dataset, runner: StreamRunner
) -> StreamingQuery:
    """Append each position or feed entry exactly once, as text with its lineage."""
    flattened_df = CLEANING_SPECS[dataset].flatten(documents)
    return runner.start(flattened_df.writeStream.format("parquet").option("path", path))


def append_new_rows(
    documents: DataFrame, tables_dir: str, dataset: Dataset, runner: StreamRunner
) -> StreamingQuery:
    """Clean incoming documents and append rows with new keys to the curated table."""
    curated_table(documents.sparkSession, tables_dir, dataset).ensure()
    return runner.for_each_batch(
        documents, lambda batch_df: load_documents(batch_df, tables_dir, dataset)
    )


def refresh_report(
    staged_streams: Mapping[Dataset, DataFrame],
    tables_dir: str,
    report_dir: str,
    runner: StreamRunner,
) -> StreamingQuery:
    """Load streams of staged rows and rebuild the full-history report after each micro-batch.

    The streams are unioned into one query so that two loads never race to write the report.
    """
    struct_dfs = [
        df.select(F.struct("*").alias(dataset.name))
        for dataset, df in staged_streams.items()
    ]
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), struct_dfs
    )

    def load_and_report(batch_df: DataFrame) -> None:
        def load_dataset(dataset: Dataset) -> None:
            staged_df = batch_df.filter(F.isnotnull(dataset.name)).select(
                f"{dataset.name}.*"
            )
            load_staged(staged_df, tables_dir, dataset)

        map_concurrently(batch_df.sparkSession, load_dataset, list(staged_streams))
        report_on_tables(batch_df.sparkSession, tables_dir, report_dir)

    return runner.for_each_batch(combined_df, load_and_report)
