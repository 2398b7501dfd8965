"""A scratch workspace for running jobs on snapshot data without modifying the snapshot."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger.datasets import Dataset
from skyledger.scratch import new_scratch_path
from skyledger.session import run_concurrently
from skyledger.sources import landing
from skyledger.sources.clean_csv import append_staged_csv
from skyledger.sources.snapshot import Snapshot
from skyledger.sources.tables import curated_table
from skyledger.streaming.running import StreamRunner


class Workspace:
    """A job's input, output and checkpoint paths under a new scratch directory."""

    def __init__(self, spark: SparkSession, snapshot_dir: str):
        self.spark = spark
        self.snapshot = Snapshot(spark, snapshot_dir)
        root = new_scratch_path(spark)
        self.data_dir = f"{root}/data"
        self.tables_dir = f"{root}/tables"
        self.output_dir = f"{root}/output"
        self.stream_run = StreamRunner(f"{root}/progress")

    def restore(
        self,
        documents: tuple[Dataset, ...] = (),
        staged: tuple[Dataset, ...] = (),
        tables: tuple[Dataset, ...] = (),
    ) -> "Workspace":
        """Write the selected snapshot layers to the workspace in the formats the jobs expect."""
        run_concurrently(
            self.spark,
            *(partial(self._restore_documents, dataset) for dataset in documents),
            *(partial(self._restore_staged, dataset) for dataset in staged),
            *(partial(self._restore_table, dataset) for dataset in tables),
        )
        return self

    def staged_path(self, dataset: Dataset) -> str:
        return f"{self.data_dir}/staged_{dataset.name}"

    def read_table(self, dataset: Dataset) -> DataFrame:
        return curated_table(self.spark, self.tables_dir, dataset).read()

    def _restore_documents(self, dataset: Dataset) -> None:
        landing.append_documents(
            self.snapshot.documents(dataset), self.data_dir, dataset
        )

    def _restore_staged(self, dataset: Dataset) -> None:
        append_staged_csv(
            self.snapshot.staged(dataset), self.staged_path(dataset), dataset
        )

    def _restore_table(self, dataset: Dataset) -> None:
        table = curated_table(self.spark, self.tables_dir, dataset).ensure()
        table.append(self.snapshot.stored(dataset))
