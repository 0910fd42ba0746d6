"""A streaming file source and its two lake sinks: Parquet append and ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rallylake.sources.lake import Lake
from rallylake.sources.layout import Layout


@dataclass(frozen=True)
class Feed:
    """A stream of Parquet files landing in ``inbox``, with output and checkpoints stored in the lake.

    With a trigger ``interval`` such as ``"1 minute"``, the stream keeps running. Without one, it processes the
    available files and stops, which suits scheduled jobs. Either way, a restart resumes from the checkpoint.
    """

    lake: Lake
    inbox: str
    interval: str | None = None
    files_per_batch: int = 1000

    def read(self, layout: Layout) -> DataFrame:
        reader = self.lake.spark.readStream.schema(layout.ddl).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        # By default, Spark ignores files modified more than a week before the newest file it has seen.
        return reader.option("maxFileAge", "36500d").parquet(self.inbox)

    def append_to(self, table: str, stream_df: DataFrame) -> StreamingQuery:
        """Append rows exactly once, using the commit log of Spark's file sink."""
        return self._start(
            table,
            stream_df.writeStream.format("parquet").option(
                "path", self._rows_path(table)
            ),
        )

    def apply_to(
        self,
        table: str,
        stream_df: DataFrame,
        batch_fn: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Call ``batch_fn`` with each micro-batch and its id. It must skip batches that it has already applied."""
        return self._start(table, stream_df.writeStream.foreachBatch(batch_fn))

    def appended(self, table: str) -> DataFrame:
        """Read the committed rows of a table written by :meth:`append_to`."""
        return self.lake.spark.read.parquet(self._rows_path(table))

    def _rows_path(self, table: str) -> str:
        return self.lake.folder.child(f"{table}/rows")

    def _start(self, table: str, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_path = self.lake.folder.child(f"{table}/progress")
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()
