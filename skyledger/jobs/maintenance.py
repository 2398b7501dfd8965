"""Maintenance jobs for the landing directory and the curated approaches table."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import storage
from skyledger.datasets import APPROACHES, DATASETS, STAGED_ORDER, Dataset
from skyledger.functions.evaluation import with_pushdown_barrier
from skyledger.jobs.load import first_fitting
from skyledger.operators.dedup import keep_first, keep_last, filter_new_rows
from skyledger.operators.lookup import Lookup
from skyledger.scratch import materialize, saved
from skyledger.session import map_concurrently
from skyledger.sources import landing
from skyledger.sources.tables import curated_table
from skyledger.transforms.cleaning import (
    CLEANING_SPECS,
    count_entries,
    parse_typed_rows,
)
from skyledger.transforms.conforming import conform, fits

_PROVENANCE_COLUMNS = ("ingestion_ts", "source")


def archive_landing(spark: SparkSession, data_dir: str, archive_dir: str) -> None:
    """Copy landed documents into bundles by dataset and landing day, deduplicated by file name.

    The archive is itself a landing directory that every job can read. The originals are left for
    the operator to remove.
    """

    def archive_dataset(dataset: Dataset) -> None:
        raw_df = landing.read_texts(spark, data_dir, dataset)
        bundle_dir = landing.bundle_folder(archive_dir, dataset)
        if storage.exists(spark, bundle_dir):
            days = [
                day for (day,) in raw_df.select(_landing_day()).distinct().collect()
            ]
            paths = storage.partition_paths(spark, bundle_dir, "landing_day", days)
            raw_df = filter_new_rows(
                raw_df, spark.read.json(paths, "file_name string"), ["file_name"]
            )
        archive_df = keep_first(raw_df, ["file_name"], ["file_name"]).select(
            "*", _landing_day()
        )
        landing.append_bundles(
            archive_df, archive_dir, dataset, partition_by=["landing_day"]
        )

    map_concurrently(spark, archive_dataset, DATASETS)


def landing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the contents of a landing directory or archive by dataset and landing day."""

    def build_manifest(dataset: Dataset) -> DataFrame:
        documents_df = landing.read_documents(spark, data_dir, dataset)
        return documents_df.groupBy(
            F.lit(dataset.name).alias("dataset"), _landing_day()
        ).agg(
            F.count("*").alias("documents"),
            F.sum(count_entries() if dataset is APPROACHES else F.lit(1)).alias(
                "records"
            ),
            F.min("file_name").alias("first_file"),
            F.max("file_name").alias("last_file"),
        )

    return reduce(DataFrame.union, map_concurrently(spark, build_manifest, DATASETS))


def merge_latest_forecasts(staged_df: DataFrame, tables_dir: str) -> DataFrame:
    """Upsert the latest valid staged row for each approach into the curated table.

    Rows that differ only in provenance are ignored, and only changed month partitions are rewritten.
    Returns the whole table with each row's ``action``: inserted, updated or unchanged.
    """
    table = curated_table(staged_df.sparkSession, tables_dir, APPROACHES).ensure()
    key_cols = list(APPROACHES.key)
    payload = F.struct(
        *(
            name
            for name in table.schema.names
            if name not in (*key_cols, *_PROVENANCE_COLUMNS)
        )
    )
    action = F.when(F.isnull("stored"), "inserted").when(
        F.col("stored") != payload, "updated"
    )
    latest_valid_df = keep_last(
        staged_df.filter(fits(APPROACHES)), key_cols, STAGED_ORDER
    )
    with saved(conform(latest_valid_df, APPROACHES)) as updates_df:
        existing_df = table.read(table.months_of(updates_df)).select(
            *key_cols, payload.alias("stored")
        )
        compared_df = updates_df.join(existing_df, key_cols, "left").withColumn(
            "action", action
        )
        changes_df = materialize(
            compared_df.filter("action IS NOT NULL").drop("stored")
        )
    table.upsert(changes_df)
    merged_df = Lookup(changes_df.select(*key_cols, "action"), key_cols).join(
        table.read(), "left"
    )
    return merged_df.select(*table.schema.names, "action").fillna(
        {"action": "unchanged"}
    )


def reprocess_month(feeds_df: DataFrame, tables_dir: str, month: str) -> None:
    """Rebuild one ``yyyy-MM`` partition of the curated approaches table from the raw feeds."""
    month = f"{datetime.strptime(month, '%Y-%m'):%Y-%m}"
    table = curated_table(feeds_df.sparkSession, tables_dir, APPROACHES).ensure()
    data_col = APPROACHES.data_field
    month_df = feeds_df.withColumn(
        data_col, F.map_filter(data_col, lambda key, _: key.startswith(month))
    )
    complete_df = parse_typed_rows(month_df, APPROACHES).filter("is_complete")
    parsed_df = complete_df.select(with_pushdown_barrier(F.struct("*")))
    first_valid_df = first_fitting(
        parsed_df, CLEANING_SPECS[APPROACHES].arrival, APPROACHES
    )
    table.replace_months(conform(first_valid_df, APPROACHES), [month])


def _landing_day() -> Column:
    """Extract the ``yyyyMMdd`` after the file name prefix, defaulting to ``unknown``."""
    day = F.substring("file_name", 9, 8)
    return (
        F.when(day.rlike(r"\A\d{8}\z"), day).otherwise("unknown").alias("landing_day")
    )
