"""Transform landed documents into clean CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.datasets import APPROACHES, DATASETS, Dataset
from skyledger.functions.numbers import parse_count
from skyledger.scratch import saved
from skyledger.session import map_concurrently, create_small_df
from skyledger.sources.clean_csv import write_clean_csv
from skyledger.sources.landing import read_documents
from skyledger.transforms.cleaning import clean_rows, deduplicate_with_counts

_ROW_COUNTS_SCHEMA = (
    "dataset string, documents bigint, rows_declared bigint, rows_read bigint, "
    "rows_incomplete bigint, rows_repeated bigint, rows_kept bigint"
)


def clean_path(data_dir: str, dataset: Dataset) -> str:
    return f"{data_dir}/{dataset.clean_name}"


def clean_dataset(spark: SparkSession, data_dir: str, dataset: Dataset) -> str:
    """Overwrite one dataset's clean output from all its landed documents and return the path."""
    path = clean_path(data_dir, dataset)
    write_clean_csv(
        clean_rows(read_documents(spark, data_dir, dataset), dataset), path, dataset
    )
    return path


def clean_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite both clean outputs. Nothing is written if either dataset's documents are missing.

    Returns reconciliation counts per dataset: every row read is incomplete, a duplicate or kept.
    """
    documents_by_dataset = {
        dataset: read_documents(spark, data_dir, dataset) for dataset in DATASETS
    }

    def clean_and_count(dataset: Dataset) -> tuple:
        with saved(
            deduplicate_with_counts(documents_by_dataset[dataset], dataset)
        ) as deduplicated_df:
            clean_df = deduplicated_df.filter("is_complete").select(
                *dataset.clean_columns
            )
            write_clean_csv(clean_df, clean_path(data_dir, dataset), dataset)
            n_read, n_complete, n_kept = deduplicated_df.selectExpr(
                "coalesce(sum(copies), 0)",
                "coalesce(sum(copies) FILTER (WHERE is_complete), 0)",
                "count_if(is_complete)",
            ).first()
        element_count = (
            parse_count(F.col("element_count"))
            if dataset is APPROACHES
            else F.lit(None)
        )
        n_documents, n_declared = (
            documents_by_dataset[dataset]
            .agg(F.count("*"), F.sum(element_count))
            .first()
        )
        return (
            dataset.name,
            n_documents,
            n_declared,
            n_read,
            n_read - n_complete,
            n_complete - n_kept,
            n_kept,
        )

    return create_small_df(
        spark, map_concurrently(spark, clean_and_count, DATASETS), _ROW_COUNTS_SCHEMA
    )
