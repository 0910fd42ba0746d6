"""Fact tables partitioned by calendar month, so loads rewrite only the affected partitions and reads can prune."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylake.errors import MissingTableError, PublishError
from rallylake.functions.calendar import day_literal
from rallylake.operators.joins import union_all
from rallylake.operators.keys import compute_key_stats
from rallylake.sources.lake import LOAD_PARTITION_COLUMN, Lake, TableVersion
from rallylake.sources.scratch import PARQUET_OPTIONS, materialize, scratch_scope


@dataclass(frozen=True)
class MonthlyTable:
    """A lake table partitioned by a ``month`` column derived from the ``dated_by`` column.

    Each version lists one folder per month. A restatement writes new folders for the affected months and reuses the
    rest, so it is as atomic as any other publish. The first ``key`` column identifies the entity whose rows are
    replaced together.
    """

    lake: Lake
    table: str
    key: Sequence[str]
    dated_by: str
    month: str
    comment: str = ""

    def months(self) -> list[date]:
        """Return the first day of each stored month."""
        version = self.lake.version(self.table)
        return sorted(map(_parse_partition_month, version.folders)) if version else []

    def read(self, since: date | None = None, until: date | None = None) -> DataFrame:
        """Read the rows in an inclusive date range. Partitions outside the range are neither listed nor scanned."""
        version = self.lake.version(self.table)
        if version is None:
            raise MissingTableError(
                f"{self.table} is not published in {self.lake.folder.path}"
            )
        start_month = (since or date.min).replace(day=1)
        end_date = until or date.max
        folders = [
            folder
            for folder in version.folders
            if start_month <= _parse_partition_month(folder) <= end_date
        ]
        rows = self.lake.scan(replace(version, folders=folders))
        month_col = F.col(self.month)
        date_col = F.col(self.dated_by)
        if since:
            rows = rows.filter(
                (month_col >= day_literal(start_month))
                & (date_col >= day_literal(since))
            )
        return (
            rows.filter(
                (month_col <= day_literal(until)) & (date_col <= day_literal(until))
            )
            if until
            else rows
        )

    def in_months_of(self, dates_df: DataFrame) -> DataFrame:
        """Read the months covered by a single-column DataFrame of dates, using dynamic partition pruning."""
        stored_months = self.months() or [date.min]
        months = dates_df.select(
            F.trunc(dates_df.columns[0], "month").alias(self.month)
        ).distinct()
        # Limit the broadcast to at most one row per month in the stored range.
        months = months.filter(
            F.col(self.month).between(
                day_literal(stored_months[0]), day_literal(stored_months[-1])
            )
        )
        return self.read().join(F.broadcast(months), self.month, "left_semi")

    def restate(
        self, rows: DataFrame, withdrawn: DataFrame | None = None, **properties
    ) -> list[date]:
        """Replace all stored rows of the entities in ``rows``, and delete those of the ``withdrawn`` entities.

        Returns the rewritten months: those in ``rows`` and those that previously held the affected entities.
        Nothing is published if a date is null or a key is null or duplicated. The operation is idempotent.
        """
        current = self.lake.version(self.table)
        entity_key = self.key[0]
        with scratch_scope(self.lake.spark):
            rows = rows.withColumn(self.month, F.trunc(self.dated_by, "month"))
            previous_months = []
            if current:
                rows = materialize(rows, "delivered")
                affected_ids = union_all(
                    df.select(entity_key) for df in (rows, withdrawn) if df is not None
                )
                # Scan only the entity key column of the other partitions to find rows whose date has changed.
                previous_months_df = (
                    self.read()
                    .join(affected_ids, entity_key, "left_semi")
                    .select(self.month)
                    .distinct()
                )
                previous_months_df = materialize(previous_months_df, "former-months")
                previous_months = [month for (month,) in previous_months_df.collect()]
                unchanged_df = self.in_months_of(
                    previous_months_df.union(rows.select(self.month))
                ).join(affected_ids, entity_key, "left_anti")
                rows = rows.unionByName(unchanged_df)
            staged = self._stage(rows)

        affected_months = sorted(
            {*map(_parse_partition_month, staged.folders), *previous_months}
        )
        if affected_months or not current:
            reused_folders = (
                [
                    folder
                    for folder in current.folders
                    if _parse_partition_month(folder) not in affected_months
                ]
                if current
                else []
            )
            new_version = replace(
                staged,
                folders=sorted(
                    [*reused_folders, *staged.folders], key=_parse_partition_month
                ),
            )
            self.lake.publish(
                new_version,
                self.comment,
                after=current.number if current else 0,
                **properties,
            )
        return affected_months

    def _stage(self, rows: DataFrame) -> TableVersion:
        load_dir = f"{LOAD_PARTITION_COLUMN}=rows-{uuid.uuid4().hex}"
        # Rebalance so that small partitions are written as one file and large ones are split across tasks.
        writer = (
            rows.hint("rebalance", self.month)
            .write.options(**PARQUET_OPTIONS)
            .partitionBy(self.month)
        )
        writer.parquet(self.lake.folder.child(f"{self.table}/{load_dir}"))
        folders = [
            f"{load_dir}/{name}"
            for name in self.lake.folder.names(f"{self.table}/{load_dir}")
        ]
        staged = TableVersion(
            self.table, folders, rows.schema.jsonValue(), partitioned_by=self.month
        )
        if not all(folder[-1].isdigit() for folder in folders):
            raise PublishError(f"{self.table} has rows without a {self.dated_by}")
        _, null_keys, duplicate_keys, _ = compute_key_stats(
            self.lake.scan(staged), self.key
        ).first()
        if null_keys or duplicate_keys:
            raise PublishError(
                f"{self.table} has {null_keys} null and {duplicate_keys} repeated keys"
            )
        return staged


def _parse_partition_month(folder: str) -> date:
    return date.fromisoformat(folder.rpartition("=")[2])
