"""Publish the operational logs to the catalog and track row count and schema changes between table builds."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rallylake.certification.structure import SCHEMA_LOG
from rallylake.concurrency import map_concurrently
from rallylake.plans.ledger import SUCCEEDED
from rallylake.plans.runs import TABLE_RUNS
from rallylake.sources.lake import Lake
from rallylake.sources.metastore import Namespace

TABLE_HISTORY = "table_history"

_TABLE_HISTORY_QUERY = f"""
    WITH layouts AS (
        SELECT run_id, table_name, map_from_entries(collect_set((column_name, data_type))) AS types
        FROM {{{SCHEMA_LOG.name}}}
        GROUP BY run_id, table_name
    ), builds AS (
        SELECT *, row_number() OVER history AS build_number, lag(row_count) OVER history AS prior_rows,
            lag(types) IGNORE NULLS OVER history AS prior_types
        FROM {{{TABLE_RUNS.name}}} LEFT JOIN layouts USING (run_id, table_name)
        WHERE status = '{SUCCEEDED}'
        WINDOW history AS (PARTITION BY table_name ORDER BY finished_at, run_id)
    ), compared AS (
        SELECT *, array_sort(map_keys(types)) AS names, array_sort(map_keys(prior_types)) AS prior_names FROM builds
    )
    SELECT table_name, build_number, row_count, row_count - prior_rows AS row_change,
        array_join(array_except(names, prior_names), ',') AS added_columns,
        array_join(array_except(prior_names, names), ',') AS dropped_columns,
        array_join(filter(array_intersect(names, prior_names), name -> types[name] <> prior_types[name]), ',')
            AS retyped_columns,
        job, run_id, finished_at
    FROM compared
"""


def publish_logs(namespace: Namespace) -> dict[str, str]:
    """Publish all logs in the lake and the ``table_history`` view, and return their fully qualified names."""
    lake = namespace.lake
    for log_spec in (TABLE_RUNS, SCHEMA_LOG):
        lake.log(log_spec).declare(log_spec.schema)
    logs = lake.logs()
    qualified_names = dict(
        zip(
            (log.name for log in logs),
            map_concurrently(lake.spark, namespace.replace_log, logs),
        )
    )
    comment = "How the rows and columns of each table changed from build to build"
    qualified_names[TABLE_HISTORY] = namespace.replace_view(
        TABLE_HISTORY, _TABLE_HISTORY_QUERY.format_map(qualified_names), comment
    )
    return qualified_names


def table_history(lake: Lake, database: str | None = None) -> DataFrame:
    """Return one row per successful table build, compared with the previous build using only the logs.

    ``row_change``, ``added_columns``, ``dropped_columns`` and ``retyped_columns`` are null for a table's first build.
    A failed run logs no schemas, so the three column lists are null for its builds and the next successful run reports
    the change.
    """
    return lake.spark.table(publish_logs(Namespace(lake, database))[TABLE_HISTORY])
