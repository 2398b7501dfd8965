"""Helpers for starting and awaiting streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


@dataclass(frozen=True)
class StreamRunner:
    """Starts a streaming query with a checkpoint location and trigger.

    If ``every`` is set, e.g. to ``"1 hour"``, the query triggers at that interval until stopped.
    Otherwise it processes the available data and terminates, and a later run with the same
    ``progress_dir`` resumes from the checkpoint.
    """

    progress_dir: str
    every: str | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.progress_dir)
            .trigger(**trigger)
            .start()
        )

    def for_each_batch(
        self,
        df: DataFrame,
        process_batch: Callable[[DataFrame], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` on each micro-batch.

        A batch may be replayed after a restart, so ``process_batch`` must be idempotent.
        """
        writer = df.writeStream.outputMode(mode)
        return self.start(
            writer.foreachBatch(lambda batch_df, _: process_batch(batch_df))
        )


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while queries:
            queries = [query for query in queries if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
