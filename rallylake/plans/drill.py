"""Recovery drills: inject a failure, rerun the job, and report the state visible to readers after each attempt."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rallylake.certification.rules import STRUCTURE_CHECKS
from rallylake.errors import CheckCrashedError, RallylakeError
from rallylake.operators.joins import left_join_all, union_all
from rallylake.plans.certify import CERTIFY_JOB, SCORES, certify
from rallylake.plans.ledger import LEDGER_TABLE, get_latest_successful_run
from rallylake.plans.runs import TABLE_RUNS
from rallylake.plans.silver import SILVER_JOB, build_silver
from rallylake.silver.entities import SPECS
from rallylake.sources.lake import Lake, TableVersion
from rallylake.sources.release import RawRelease
from rallylake.sources.scratch import create_literal_df


class InjectedFailure(RallylakeError):
    """Raised to simulate a job failure during a recovery drill."""


class FaultInjectingLake(Lake):
    """A lake that stages the ``stop_at`` table normally but fails just before publishing it."""

    def __init__(self, spark: SparkSession, location: str, release: str, stop_at: str):
        super().__init__(spark, location, release)
        self._stop_at = stop_at

    def publish(self, staged: TableVersion, *args, **kwargs) -> TableVersion:
        if staged.table == self._stop_at:
            raise InjectedFailure(f"Stopped before publishing {staged.table}")
        return super().publish(staged, *args, **kwargs)


def simulate_build_recovery(
    spark: SparkSession,
    source_dir: str,
    location: str,
    entities: Sequence[str],
    stop_at: str,
    release: str = "drill",
) -> DataFrame:
    """Fail a silver build, then retry it using only persisted state. Returns one row per attempt and entity."""
    lakes = FaultInjectingLake(
        spark, location, release, SPECS[stop_at].silver_table
    ), Lake(spark, location, release)
    report_dfs = []
    for attempt, lake in enumerate(lakes, start=1):
        with suppress(InjectedFailure):
            build_silver(lake, RawRelease.from_folder(spark, source_dir), entities)
        report_dfs.append(
            _read_stored_state(lake).select(F.lit(attempt).alias("attempt"), "*")
        )
    return union_all(report_dfs)


def simulate_check_crash(
    lake: Lake, source_dir: str, check: str = "foreign_key"
) -> DataFrame:
    """Run certification with a Spark job failure injected into one check, then rerun it normally.

    Returns one row per recorded attempt and pillar.
    """

    def crashing_check(*args) -> DataFrame:
        return STRUCTURE_CHECKS[check](*args).withColumn(
            "status", F.raise_error("Stopped by the drill")
        )

    with suppress(CheckCrashedError):
        certify(lake, source_dir, checks={**STRUCTURE_CHECKS, check: crashing_check})
    certify(lake, source_dir)

    attempt_number = F.row_number().over(
        Window.partitionBy("job").orderBy("started_at")
    )
    runs_df = (
        lake.read(LEDGER_TABLE)
        .filter(F.col("job") == CERTIFY_JOB)
        .withColumn("attempt", attempt_number)
    )
    return (
        lake.read_log(SCORES)
        .join(runs_df, "run_id")
        .selectExpr(
            "attempt",
            "pillar",
            "passed",
            "warned",
            "failed",
            "errored",
            "decision",
            "status AS run_status",
            "gate_open",
        )
    )


def _read_stored_state(lake: Lake) -> DataFrame:
    latest_run = lake.read(LEDGER_TABLE).orderBy(F.desc("started_at")).first()
    visible_row_counts = [
        (
            spec.silver_table,
            spec.job,
            lake.version(spec.silver_table) and lake.read(spec.silver_table).count(),
        )
        for spec in SPECS.values()
    ]
    return left_join_all(
        lake.read_log(TABLE_RUNS)
        .filter(F.col("run_id") == latest_run.run_id)
        .select("table_name", "status"),
        "table_name",
        create_literal_df(
            lake.spark,
            visible_row_counts,
            "table_name string, job string, visible_rows bigint",
        ),
    ).select(
        "job",
        F.col("status").alias("job_status"),
        F.lit(latest_run.status).alias("run_status"),
        "visible_rows",
        F.lit(get_latest_successful_run(lake, SILVER_JOB) is not None).alias(
            "downstream_allowed"
        ),
    )
