"""Read a snapshot: a folder with one Parquet table for each layer of both datasets."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger.datasets import APPROACHES, POSITIONS, RESPONSE_SCHEMA, Dataset
from skyledger.storage import file_stream

_DOCUMENT_TABLES = {POSITIONS: "position_docs", APPROACHES: "approach_feeds"}


@dataclass(frozen=True)
class Snapshot:
    """Reads each table from a ``<name>.parquet`` file or folder using its declared schema."""

    spark: SparkSession
    folder: str

    def responses(self) -> DataFrame:
        """Read ``api_responses``: one row per request attempt."""
        return self._read("api_responses", RESPONSE_SCHEMA)

    def documents(self, dataset: Dataset) -> DataFrame:
        """Read ``position_docs`` or ``approach_feeds``: one row per landed file."""
        return self._read(_DOCUMENT_TABLES[dataset], dataset.landed_schema)

    def staged(self, dataset: Dataset) -> DataFrame:
        """Read ``staged_positions`` or ``staged_approaches``: cleaned rows ready to load."""
        return self._read(f"staged_{dataset.name}", dataset.staged_schema)

    def stored(self, dataset: Dataset) -> DataFrame:
        """Read ``stored_positions`` or ``stored_approaches``: the curated table."""
        return self._read(f"stored_{dataset.name}", dataset.stored_schema)

    def stream_responses(self) -> DataFrame:
        return self._stream("api_responses", RESPONSE_SCHEMA)

    def _read(self, table_name: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/{table_name}.parquet"
        )

    def _stream(self, table_name: str, schema: StructType | str) -> DataFrame:
        # The streaming file source accepts a single file only through a glob pattern.
        pattern = f"{self.folder}/{table_name}[.]parquet"
        return file_stream(self.spark).schema(schema).parquet(pattern)
