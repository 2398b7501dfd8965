"""Read and write cleaned rows as UTF-8 CSV with warehouse column names."""

import uuid

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from skyledger import storage
from skyledger.datasets import STAGED_ORDER, Dataset
from skyledger.session import range_partition_and_sort

# Escape quotes by doubling and format infinity as pandas and spreadsheets expect.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # This defaults to NUL, which would drop NUL characters from quoted strings.
    "charToEscapeQuoteEscaping": '"',
    "timeZone": "UTC",
    "positiveInf": "inf",
    "negativeInf": "-inf",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Keep files small: values may contain line breaks, and multiline CSV is not splittable.
_ROWS_PER_FILE = 500_000


def write_clean_csv(df: DataFrame, path: str, dataset: Dataset) -> None:
    """Overwrite ``path`` with cleaned or staged rows."""
    writer = df.withColumnsRenamed(dataset.to_warehouse_names).write.options(
        **_CSV_OPTIONS
    )
    writer.option("maxRecordsPerFile", _ROWS_PER_FILE).csv(
        path, mode="overwrite", timestampFormat="yyyy-MM-dd HH:mm:ssxxx"
    )


def append_staged_csv(staged: DataFrame, path: str, dataset: Dataset) -> None:
    """Append staged rows as files that a stream reads in batch and line order."""
    with storage.ordered_delivery(staged.sparkSession, path) as temp_path:
        write_clean_csv(
            range_partition_and_sort(staged, STAGED_ORDER), temp_path, dataset
        )


def read_clean_csv(spark: SparkSession, path: str, dataset: Dataset) -> DataFrame:
    """Read a cleaned CSV file or directory. A header mismatch or malformed record fails the job."""
    return _read(spark.read, path, dataset, dataset.clean_schema)


def read_clean_batch(spark: SparkSession, path: str, dataset: Dataset) -> DataFrame:
    """Read cleaned CSV as a single staged batch, with ``line_no`` increasing within each file."""
    order_cols = {
        "batch_id": F.lit(0).cast("long"),
        "line_no": F.monotonically_increasing_id() + 1,
    }
    df = read_clean_csv(spark, path, dataset).withColumns(order_cols)
    return df.select(*dataset.staged_schema.names)


def read_staged_csv(spark: SparkSession, path: str, dataset: Dataset) -> DataFrame:
    """Read cleaned CSV files with leading ``batch_id`` and ``line_no`` columns."""
    return _read(spark.read, path, dataset, dataset.staged_schema)


def stream_staged_csv(
    spark: SparkSession,
    path: str,
    dataset: Dataset,
    files_per_batch: int | None = storage.FILES_PER_BATCH,
) -> DataFrame:
    """Like :func:`read_staged_csv`, but stream from a directory and its subdirectories."""
    reader = storage.file_stream(spark, files_per_batch).option(
        "recursiveFileLookup", True
    )
    return _read(reader, path, dataset, dataset.staged_schema)


def _read(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    dataset: Dataset,
    schema: StructType,
) -> DataFrame:
    column_mapping = dataset.to_warehouse_names
    csv_schema = StructType(
        [StructField(column_mapping.get(f.name, f.name), f.dataType) for f in schema]
    )
    # Use a null sentinel that matches no value, so empty fields are null and "" stays an empty string.
    df = reader.options(**_CSV_OPTIONS, nullValue=uuid.uuid4().hex).csv(
        path, csv_schema, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return df.toDF(*schema.names)
