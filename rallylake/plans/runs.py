"""Status tracking and audit logging for job runs."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame

from rallylake.certification.structure import SCHEMA_LOG, describe_schemas
from rallylake.plans.ledger import (
    FAILED,
    LEDGER_SCHEMA,
    SKIPPED,
    STARTED,
    SUCCEEDED,
    record_runs,
    summarize_runs,
)
from rallylake.sources.lake import Lake
from rallylake.sources.lineage import Lineage
from rallylake.sources.logs import LogSpec
from rallylake.sources.scratch import create_literal_df

TABLE_RUNS = LogSpec(
    "table_runs",
    "job string, run_started_at timestamp, expected_tables int, table_name string, "
    "status string, row_count bigint, started_at timestamp, finished_at timestamp, error string",
    required=("job", "expected_tables", "table_name", "status"),
)
QUALITY_RESULTS = LogSpec(
    "quality_results",
    "job string, verdict string, failed_rows bigint, failure_pct double, sample_keys string, severity string",
    required=("job", "verdict", "failed_rows", "severity"),
)


class TableRun(NamedTuple):
    status: str
    row_count: int | None = None
    started_at: datetime | None = None
    finished_at: datetime | None = None
    error: str | None = None


class Run:
    """Context manager that records a run's start in the ledger, and its table results and final status on exit.

    Tables that were never attempted are logged as SKIPPED. If the process is killed, the run stays STARTED and
    downstream jobs ignore it.
    """

    def __init__(
        self,
        lake: Lake,
        job: str,
        tables: Iterable[str] = (),
        upstream_run_id: str | None = None,
    ):
        self.lake = lake
        self.lineage = Lineage(job, lake.release)
        self.details: dict[str, object] = {}
        self._upstream_run_id = upstream_run_id
        self._tables = dict.fromkeys(tables, TableRun(SKIPPED))
        self.started_at = _utc_now()

    def __enter__(self) -> Run:
        self._record(STARTED)
        return self

    def __exit__(self, kind, error, traceback) -> None:
        if self._tables:
            run_fields = self.lineage.job, self.started_at, len(self._tables)
            rows = (
                (*run_fields, table, *table_run)
                for table, table_run in self._tables.items()
            )
            self.log(
                TABLE_RUNS, create_literal_df(self.lake.spark, rows, TABLE_RUNS.fields)
            )
        row_count = sum(table_run.row_count or 0 for table_run in self._tables.values())
        self._record(
            FAILED if error else SUCCEEDED,
            _utc_now(),
            row_count,
            error and _format_error(error),
        )

    def build(self, table: str, publish_fn: Callable[[], int]) -> None:
        """Call ``publish_fn``, which returns the table's row count, and record its success or failure."""
        started_at = _utc_now()
        try:
            self._tables[table] = TableRun(
                SUCCEEDED, publish_fn(), started_at, _utc_now()
            )
        except Exception as error:
            self._tables[table] = TableRun(
                FAILED, None, started_at, _utc_now(), _format_error(error)
            )
            raise

    def publish(
        self, table: str, rows: DataFrame, key: Sequence[str], comment: str
    ) -> DataFrame:
        """Publish ``rows`` as a table, validating its primary key, and return the stored table."""
        self.build(
            table,
            lambda: self.lake.replace_keyed(
                table, rows, key, comment, **self.lineage.properties()
            ),
        )
        return self.read(table)

    def row_count(self, table: str) -> int | None:
        return self._tables[table].row_count

    def read(self, table: str) -> DataFrame:
        """Read the table version published by this run."""
        return self.lake.read(table, self.lineage.run_id)

    def log(self, log_spec: LogSpec, rows: DataFrame) -> DataFrame:
        return self.lake.append_log(log_spec, rows, self.lineage.run_id)

    def log_schemas(self) -> None:
        self.log(
            SCHEMA_LOG,
            describe_schemas(
                self.lake.spark, {name: self.read(name).schema for name in self._tables}
            ),
        )

    def _record(
        self, status: str, finished_at=None, row_count=None, error=None
    ) -> None:
        record = (
            self.lineage.run_id,
            self.lineage.job,
            self.lineage.release,
            self._upstream_run_id,
            status,
            self.started_at,
            finished_at,
            row_count,
            json.dumps(self.details, default=str),
            error,
        )
        record_runs(
            self.lake, create_literal_df(self.lake.spark, [record], LEDGER_SCHEMA)
        )


def get_run_statuses(lake: Lake) -> DataFrame:
    """Derive the status of every finished run from its logs and flag the latest successful run of each job."""
    if lake.has_log(QUALITY_RESULTS):
        quality_df = lake.read_log(QUALITY_RESULTS).select(
            "run_id", "severity", "failed_rows"
        )
    else:
        quality_df = create_literal_df(
            lake.spark, [], "run_id string, severity string, failed_rows bigint"
        )
    return summarize_runs(
        lake.read_log(TABLE_RUNS), quality_df, ["job"], ["run_started_at", "run_id"]
    )


def _utc_now() -> datetime:
    return datetime.now(timezone.utc)


def _format_error(error: BaseException) -> str:
    return f"{type(error).__name__}: {error}"
