"""Keyed Parquet tables, partitioned by month. Each table supports one writer at a time."""

import json
import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from skyledger import storage
from skyledger.datasets import POSITIONS, Dataset
from skyledger.functions.times import format_month, utc_date
from skyledger.operators.dedup import filter_new_rows

MONTH_COLUMN = "month"
_DATE_COLUMN = "_date"
_TARGET_FILE_BYTES = 128 * 2**20


class IncompleteRewriteError(RuntimeError):
    """A rewrite is in progress or was interrupted, so some partitions may be missing."""


@dataclass(frozen=True)
class MonthlyTable:
    """A table whose ``date`` is derived from its key, so each key maps to one month partition."""

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    date: Column

    @property
    def month(self) -> Column:
        return format_month(self.date).alias(MONTH_COLUMN)

    def ensure(self) -> "MonthlyTable":
        """Prepare for writing: create or validate the table and finish any interrupted rewrite."""
        schema_path = f"{self.path}/_schema"
        expected_schema = self.schema.simpleString()
        stored_schema = storage.read_text_file(self.spark, schema_path)
        if not stored_schema:
            storage.write_text_file(self.spark, schema_path, expected_schema)
        elif stored_schema != expected_schema:
            raise ValueError(
                f"{self.path} holds a table of {stored_schema}, not of {expected_schema}"
            )
        self._finish_rewrite()
        return self

    def settled(self) -> "MonthlyTable":
        """Prepare for reading: raise ``IncompleteRewriteError`` if a rewrite is pending."""
        if storage.read_text_file(self.spark, self._pending_note):
            raise IncompleteRewriteError(
                f"{self.path} is half rewritten; the next load finishes that"
            )
        return self

    def read(self, months: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, which must exist, or only ``months`` without listing the others."""
        if months is None:
            return self._read_partitioned(self.path).drop(MONTH_COLUMN)
        paths = storage.partition_paths(self.spark, self.path, MONTH_COLUMN, months)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read_days(self, start: date, end: date) -> DataFrame:
        """Read an inclusive date range, listing only the partitions it covers."""
        return self.read(months_between(start, end)).filter(
            self.date.between(start, end)
        )

    def months_of(self, df: DataFrame) -> list[str]:
        return [row[MONTH_COLUMN] for row in df.select(self.month).distinct().collect()]

    def append(self, df: DataFrame) -> None:
        """Append rows. The caller must ensure their keys are unique and not already stored."""
        sorted_df = self._in_ranges(df.select(*self.schema.names)).drop(_DATE_COLUMN)
        storage.create_append_writer(sorted_df).partitionBy(MONTH_COLUMN).parquet(
            self.path
        )

    def upsert(self, df: DataFrame) -> None:
        """Upsert rows with unique keys, rewriting only the affected partitions."""
        months = self.months_of(df)
        if not months:
            return
        existing_df = self.read(months).withColumn("_is_old", F.lit(True))
        combined_df = self._in_ranges(
            existing_df.union(df.select(*self.schema.names, F.lit(False)))
        )
        # The range shuffle for the file layout also co-locates each key's old and new rows.
        row_number = F.row_number().over(
            Window.partitionBy(*self._file_order).orderBy("_is_old")
        )
        self._rewrite(
            combined_df.withColumn("_place", row_number).filter("_place = 1"), months
        )

    def replace_months(self, df: DataFrame, months: Collection[str]) -> None:
        """Overwrite the ``months`` partitions with ``df``, whose rows must all fall within them."""
        self._rewrite(self._in_ranges(df), months)

    def compact(self) -> list[str]:
        """Compact partitions that have too many small files and return their months."""
        files_df = self.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        )
        fragmented = (
            files_df.groupBy(
                F.regexp_extract("path", f"/{MONTH_COLUMN}=([^/]+)/[^/]+$", 1).alias(
                    MONTH_COLUMN
                )
            )
            .agg(
                F.count("*").alias("files"),
                (F.sum("length") / _TARGET_FILE_BYTES).alias("needed"),
            )
            .filter("files > 2 * needed + 2")
            .collect()
        )
        months = sorted(row[MONTH_COLUMN] for row in fragmented)
        if months:
            num_partitions = math.ceil(sum(row.needed for row in fragmented))
            self._rewrite(self._in_ranges(self.read(months), num_partitions), months)
        return months

    @property
    def _file_order(self) -> list[str]:
        return [MONTH_COLUMN, _DATE_COLUMN, *self.key]

    @property
    def _pending_note(self) -> str:
        return f"{self.path}/_pending"

    def _in_ranges(self, df: DataFrame, num_partitions: int | None = None) -> DataFrame:
        """Range-partition and sort by date and key.

        A small month ends up in one file, while a high-volume day is split across many.
        """
        dated_df = df.select("*", self.month, self.date.alias(_DATE_COLUMN))
        sort_cols = self._file_order
        partition_args = [num_partitions] if num_partitions else []
        return dated_df.repartitionByRange(
            *partition_args, *sort_cols
        ).sortWithinPartitions(*sort_cols)

    def _rewrite(self, sorted_df: DataFrame, months: Collection[str]) -> None:
        """Overwrite month partitions through a staging folder.

        An overwrite deletes a partition before the new files are in place. The data is staged and
        recorded in a manifest first, so :meth:`ensure` can retry the swap after an interruption.
        """
        with storage.staging_folder(self.spark, self.path) as staging_dir:
            output_df = sorted_df.select(*self.schema.names, MONTH_COLUMN)
            output_df.write.partitionBy(MONTH_COLUMN).parquet(f"{staging_dir}/rows")
            manifest = {
                "folder": staging_dir.rpartition("/")[2],
                "months": sorted(months),
            }
            storage.write_text_file(
                self.spark, self._pending_note, json.dumps(manifest)
            )
            self._finish_rewrite()

    def _finish_rewrite(self) -> None:
        manifest_json = storage.read_text_file(self.spark, self._pending_note)
        if not manifest_json:
            return
        manifest = json.loads(manifest_json)
        staging_path = f"{self.path}/{manifest['folder']}/rows"
        writer = self._read_partitioned(staging_path).write.partitionBy(MONTH_COLUMN)
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite"
        )
        for month in manifest["months"]:
            if not storage.exists(self.spark, f"{staging_path}/{MONTH_COLUMN}={month}"):
                self.read([]).write.parquet(
                    f"{self.path}/{MONTH_COLUMN}={month}", mode="overwrite"
                )
        storage.write_text_file(self.spark, self._pending_note, "")

    def _read_partitioned(self, path: str) -> DataFrame:
        schema = StructType([*self.schema, StructField(MONTH_COLUMN, StringType())])
        return self.spark.read.schema(schema).parquet(path)


def months_between(start: date, end: date) -> list[str]:
    month_indices = range(12 * start.year + start.month - 1, 12 * end.year + end.month)
    return [f"{index // 12:04}-{index % 12 + 1:02}" for index in month_indices]


def partition_date(dataset: Dataset) -> Column:
    """Return the date used to partition a row, derived from its stored key."""
    return (
        utc_date(F.col("timestamp_unix"))
        if dataset is POSITIONS
        else F.col("reference_date")
    )


def curated_table(
    spark: SparkSession, tables_dir: str, dataset: Dataset
) -> MonthlyTable:
    """Return the dataset's curated table under ``tables_dir``. It does not need to exist yet."""
    path = f"{tables_dir}/{dataset.name}"
    return MonthlyTable(
        spark, path, dataset.stored_schema, dataset.key, partition_date(dataset)
    )


def append_idempotent(df: DataFrame, path: str, key: Sequence[str]) -> None:
    """Append only rows with new keys to a plain Parquet log, so reruns add no duplicates."""
    spark = df.sparkSession
    if storage.exists(spark, path):
        df = filter_new_rows(df, spark.read.schema(df.schema).parquet(path), key)
    storage.create_append_writer(df.hint("rebalance")).parquet(path)
