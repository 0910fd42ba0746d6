"""The run ledger: one record per run, inserted when the run starts and updated with its final status."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rallylake.errors import ConcurrentPublishError, UpstreamError
from rallylake.operators.joins import left_join_all, join_dimension
from rallylake.sources.lake import Lake
from rallylake.sources.logs import LogSpec, align

LEDGER_TABLE = "operations/runs"
LEDGER_SCHEMA = (
    "run_id string, job string, release string, upstream_run_id string, status string, "
    "started_at timestamp, finished_at timestamp, row_count bigint, details string, error string"
)
REQUIRED_FIELDS = ("run_id", "status")

STARTED = "STARTED"
SUCCEEDED = "SUCCEEDED"
FAILED = "FAILED"
SKIPPED = "SKIPPED"
CRITICAL = "CRITICAL"


def align_to_ledger_schema(records_df: DataFrame) -> DataFrame:
    """Align records to the ledger schema using the log alignment rules. A null required field raises on evaluation."""
    aligned_df = align(
        records_df,
        LogSpec(LEDGER_TABLE, LEDGER_SCHEMA, REQUIRED_FIELDS).schema,
        LEDGER_TABLE,
    )
    null_checks = {
        name: F.expr(f"coalesce({name}, raise_error('A run record has no {name}'))")
        for name in REQUIRED_FIELDS
    }
    return aligned_df.withColumns(null_checks)


def upsert_run_records(ledger_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Upsert records by ``run_id``, replacing only STARTED records and preserving finished ones.

    The ``outcome`` column marks each row as INSERTED, UPDATED or UNCHANGED.
    """
    is_started = F.col("status") == STARTED
    unchanged_df = ledger_df.filter(~is_started).unionByName(
        ledger_df.filter(is_started).join(records_df, "run_id", "left_anti")
    )
    started_runs_df = (
        ledger_df.filter(is_started)
        .selectExpr("run_id", "'UPDATED' AS outcome")
        .distinct()
    )
    upserted_df = left_join_all(records_df, "run_id", started_runs_df).fillna(
        {"outcome": "INSERTED"}
    )
    return unchanged_df.withColumn("outcome", F.lit("UNCHANGED")).unionByName(
        upserted_df
    )


def record_runs(lake: Lake, records_df: DataFrame) -> DataFrame:
    """Upsert records into the stored ledger and return it. On a write conflict, retry against the latest version."""
    aligned_df = align_to_ledger_schema(records_df)
    while True:
        version = lake.version(LEDGER_TABLE)
        merged_df = upsert_run_records(
            lake.scan(version) if version else aligned_df.limit(0), aligned_df
        )
        try:
            return lake.scan(
                lake.publish(
                    lake.stage(LEDGER_TABLE, merged_df),
                    "Runs",
                    after=version.number if version else 0,
                )
            )
        except ConcurrentPublishError:
            if lake.version(LEDGER_TABLE) == version:
                raise


def get_latest_successful_run(lake: Lake, job: str) -> Row | None:
    if lake.version(LEDGER_TABLE) is None:
        return None
    successful_runs_df = lake.read(LEDGER_TABLE).filter(
        (F.col("job") == job) & (F.col("status") == SUCCEEDED)
    )
    return successful_runs_df.orderBy(F.desc("finished_at"), "run_id").first()


def require_successful_run(lake: Lake, job: str) -> Row:
    run = get_latest_successful_run(lake, job)
    if run is None:
        raise UpstreamError(
            f"Release {lake.release} has no successful {job} run to build on"
        )
    return run


def summarize_runs(
    table_results_df: DataFrame,
    quality_results_df: DataFrame,
    series_cols: Sequence[str],
    run_cols: Sequence[str],
) -> DataFrame:
    """Derive each run's status from its logs and flag the latest successful run in each series.

    Runs are keyed by ``series_cols`` and ``run_cols``, and ordered by ``run_cols``. A run succeeded if its number of
    successful tables equals ``expected_tables`` and no critical quality rule has ``failed_rows``.
    """
    key_cols = [*series_cols, *run_cols]
    table_totals_df = table_results_df.groupBy(*key_cols).agg(
        F.expr(f"int(count_if(status = '{SUCCEEDED}')) AS tables_complete"),
        F.expr("coalesce(sum(row_count), 0) AS row_count"),
        F.expr("max(expected_tables) AS expected_tables"),
    )
    join_keys = [name for name in key_cols if name in quality_results_df.columns]
    critical_failures_df = (
        quality_results_df.filter(F.col("severity") == CRITICAL)
        .groupBy(*join_keys)
        .agg(F.sum("failed_rows").alias("critical_rows"))
    )
    runs_df = (
        left_join_all(table_totals_df, join_keys, critical_failures_df)
        .fillna({"critical_rows": 0})
        .withColumns(
            {
                "succeeded": F.expr(
                    "tables_complete = expected_tables AND critical_rows = 0"
                ),
                "position": F.struct(*run_cols),
            }
        )
    )
    latest_success_df = (
        runs_df.filter("succeeded")
        .groupBy(*series_cols)
        .agg(F.max("position").alias("latest"))
    )
    return join_dimension(runs_df, latest_success_df, series_cols).selectExpr(
        *key_cols,
        "tables_complete",
        "row_count",
        "critical_rows",
        f"if(succeeded, '{SUCCEEDED}', '{FAILED}') AS status",
        "position <=> latest AS latest_success",
    )
