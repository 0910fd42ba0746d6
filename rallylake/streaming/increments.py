"""Incremental lake tables for streaming writes, where batch cost scales with batch size rather than table size."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from rallylake.sources.lake import Lake, TableVersion

COMPACTION_THRESHOLD = 8


@dataclass(frozen=True)
class IncrementalTable:
    """A merge-on-read table: each micro-batch adds a folder, and ``combine`` merges rows by key at read time.

    The newest folders are compacted once there are :data:`COMPACTION_THRESHOLD` of them and the oldest of those is no
    larger than the rest combined. Each row is therefore rewritten O(log n) times, and a large folder is never
    rewritten just to absorb small ones. Replaced folders are retained for readers of earlier versions;
    :meth:`superseded` lists them for a retention job.

    Each version records the id of the batch that produced it, so replaying a batch is a no-op.
    """

    name: str
    combine: Callable[[DataFrame], DataFrame] = lambda df: df
    clustered_by: str | None = None

    def read(self, lake: Lake) -> DataFrame:
        return self.combine(lake.read(self.name))

    def add(self, lake: Lake, df: DataFrame, batch_id: int) -> None:
        current = lake.version(self.name)
        if current and current.properties["batch_id"] >= batch_id:
            return
        folders, row_counts = (
            (list(current.folders), list(current.properties["sizes"]))
            if current
            else ([], [])
        )
        staged, row_count = self._stage(lake, df)
        if row_count:
            folders = [*folders, *staged.folders]
            row_counts = [*row_counts, row_count]

        for start in range(len(row_counts) - COMPACTION_THRESHOLD + 1):
            if row_counts[start] <= sum(row_counts[start + 1 :]):
                compacted, row_count = self._stage(
                    lake, lake.scan(replace(staged, folders=folders[start:]))
                )
                folders = [*folders[:start], *compacted.folders]
                row_counts = [*row_counts[:start], row_count]
                break
        version = replace(staged, folders=folders)
        lake.publish(
            version,
            after=current.number if current else 0,
            batch_id=batch_id,
            sizes=row_counts,
        )

    def superseded(self, lake: Lake) -> list[str]:
        """List the folders unused by the latest version. They can be deleted once no stream or older reader is running."""
        unused = set(lake.folder.names(self.name)) - set(
            lake.version(self.name).folders
        )
        return [
            lake.folder.child(f"{self.name}/{name}")
            for name in sorted(unused)
            if name.startswith("rows-")
        ]

    def _stage(self, lake: Lake, df: DataFrame) -> tuple[TableVersion, int]:
        df = self.combine(df)
        if self.clustered_by:
            df = df.hint("rebalance", self.clustered_by).sortWithinPartitions(
                self.clustered_by
            )
        staged = lake.stage(self.name, df)
        return staged, lake.scan(staged).count()
