"""Test helpers for comparing Spark results with expected rows and reference SQL."""

from __future__ import annotations

import functools
import math
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from rallylake import plain_sql


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_sql(source_dir: str, sql: str) -> list[dict]:
    with _connect(source_dir) as conn:
        return _fetch_records(conn, sql)


def run_reference_sql(
    source_dir: str, name: str, accepted_only: bool = False
) -> list[dict]:
    """Run a named reference SQL statement and return its rows. Shared intermediate tables are materialized once."""
    conn = _get_shared_connection(source_dir, accepted_only)
    for table_name, sql in plain_sql.resolve_statement_parts(
        name, accepted_only
    ).items():
        conn.execute(f"CREATE TABLE IF NOT EXISTS {table_name} AS\n{sql}")
    return _fetch_records(conn, f"FROM {name}")


@functools.cache
def _get_shared_connection(
    source_dir: str, accepted_only: bool
) -> duckdb.DuckDBPyConnection:
    return _connect(source_dir)


def _connect(source_dir: str) -> duckdb.DuckDBPyConnection:
    conn = duckdb.connect(config={"threads": 1})
    for path in Path(source_dir).glob("*.parquet"):
        conn.read_parquet(str(path)).create_view(path.stem)
    return conn


def _fetch_records(conn: duckdb.DuckDBPyConnection, sql: str) -> list[dict]:
    result = conn.execute(sql)
    column_names = [column[0] for column in result.description]
    return [dict(zip(column_names, row)) for row in result.fetchall()]


def assert_same_rows(
    actual: Iterable[Mapping], expected: Iterable[Mapping], ignore: Sequence[str] = ()
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a 1e-9 tolerance."""

    def normalize_rows(rows: Iterable[Mapping]) -> list[dict]:
        records = [
            {name: value for name, value in row.items() if name not in ignore}
            for row in rows
        ]
        return sorted(
            records,
            key=lambda row: repr(
                [value for value in row.values() if not isinstance(value, float)]
            ),
        )

    def values_match(left, right) -> bool:
        both_floats = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
            if both_floats
            else left == right
        )

    actual = normalize_rows(actual)
    expected = normalize_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row) and all(
            map(values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row} is not {expected_row}"


def collect_concurrently(
    builders: Mapping[object, Callable[[], DataFrame]],
) -> dict[object, Future]:
    """Collect small DataFrames concurrently. An exception is raised only in the test that reads the failed future."""
    with ThreadPoolExecutor(8) as pool:
        return {
            name: pool.submit(lambda build=build: collect_records(build()))
            for name, build in builders.items()
        }


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def force_shuffle_partitions(spark: SparkSession, count: int = 7):
    """Set the shuffle partition count and disable coalescing so small shuffles span several tasks, as on a cluster."""
    return settings(
        spark,
        {
            "spark.sql.shuffle.partitions": str(count),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    )


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def measure_shuffle_writes(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[object, int, int]:
    """Run an action and return its result with the total shuffle records and bytes written by its jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group)
    stage_ids = {stage for job in job_ids for stage in tracker.getJobInfo(job).stageIds}
    # Long sessions evict skipped stages from the status store first. Those wrote nothing, but every executed stage must be counted.
    stages = [
        store.lastStageAttempt(stage)
        for stage in stage_ids
        if tracker.getStageInfo(stage)
    ]
    completed = sum(stage.status().toString() == "COMPLETE" for stage in stages)
    assert completed >= sum(
        store.job(job).numCompletedStages() for job in job_ids
    ), "a stage that ran was forgotten"
    return (
        result,
        sum(stage.shuffleWriteRecords() for stage in stages),
        sum(s.shuffleWriteBytes() for s in stages),
    )
