"""Ingest a source delivery into bronze tables without transforming it."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylake.concurrency import map_concurrently
from rallylake.errors import DeliveryError, ReconciliationError
from rallylake.functions.reading import quoted
from rallylake.plans.runs import Run
from rallylake.sources.catalog import SOURCES
from rallylake.sources.inventory import Inventory, take_inventory
from rallylake.sources.lake import Lake
from rallylake.sources.layout import Layout
from rallylake.sources.lineage import BRONZE_COLUMNS, with_file_lineage
from rallylake.sources.logs import LogSpec
from rallylake.sources.release import RawRelease
from rallylake.sources.scratch import create_literal_df

log = logging.getLogger(__name__)

BRONZE_JOB = "bronze"
MATCHED = "MATCHED"


class LoadResult(NamedTuple):
    source_table: str
    raw_rows: int
    source_columns: int
    bronze_rows: int
    bronze_columns: int
    distinct_rows: int
    status: str


LOAD_RESULTS = LogSpec(
    "bronze_reconciliation",
    "source_table string, raw_rows bigint, source_columns int, "
    "bronze_rows bigint, bronze_columns int, distinct_rows bigint, status string",
    required=LoadResult._fields,
)


def ingest(
    lake: Lake, source_dir: str, sources: Sequence[Layout] = SOURCES
) -> DataFrame:
    """Overwrite each source's bronze table with its rows plus lineage columns, and return the reconciliation results.

    Nothing is written unless every source is present, readable, non-empty and free of lineage column names. A table
    is only published once its written row count and columns reconcile with the source.
    """
    with Run(
        lake, BRONZE_JOB, [_bronze_table_name(layout.name) for layout in sources]
    ) as run:
        inventory = take_inventory(lake.spark, source_dir, sources)
        run.details.update(source_dir=source_dir, unexpected_files=inventory.unexpected)
        _validate_delivery(inventory, source_dir)
        bronze_dfs = {
            layout: with_file_lineage(inventory.raw.stored(layout.name), run.lineage)
            for layout in sources
        }
        results: list[LoadResult] = []

        def load_table(layout: Layout) -> int:
            staged = lake.stage(_bronze_table_name(layout.name), bronze_dfs[layout])
            result = _reconcile_load(
                layout, inventory, written=lake.spark.read.parquet(*lake.paths(staged))
            )
            results.append(result)
            if result.status != MATCHED:
                raise ReconciliationError(
                    f"The written rows differ from the source: {result}"
                )
            lake.publish(
                staged,
                f"{layout.file_name} as delivered, with lineage",
                **run.lineage.properties(),
            )
            return result.bronze_rows

        try:
            map_concurrently(
                lake.spark,
                lambda layout: run.build(
                    _bronze_table_name(layout.name), lambda: load_table(layout)
                ),
                sources,
            )
            run.log_schemas()
        finally:
            reconciliation_df = run.log(
                LOAD_RESULTS,
                create_literal_df(lake.spark, sorted(results), LOAD_RESULTS.fields),
            )
        return reconciliation_df


def read_bronze_release(lake: Lake, run_id: str) -> RawRelease:
    """Read the bronze tables loaded by the given run, without their lineage columns."""
    return RawRelease(
        lake.spark,
        lambda name: lake.read(_bronze_table_name(name), run_id).drop(*BRONZE_COLUMNS),
    )


def _reconcile_load(
    layout: Layout, inventory: Inventory, written: DataFrame
) -> LoadResult:
    source_cols = inventory.raw.stored(layout.name).columns
    raw_count = inventory.row_counts[layout.file_name]
    row_counts_df = written.groupBy(*map(quoted, source_cols)).agg(
        F.count("*").alias("_copies")
    )
    written_count, distinct_count = row_counts_df.selectExpr(
        "coalesce(sum(_copies), 0)", "count(*)"
    ).first()
    status = (
        MATCHED
        if written_count == raw_count
        and written.columns == [*source_cols, *BRONZE_COLUMNS]
        else "FAILED"
    )
    return LoadResult(
        layout.name,
        raw_count,
        len(source_cols),
        written_count,
        len(written.columns),
        distinct_count,
        status,
    )


def _validate_delivery(inventory: Inventory, source_dir: str) -> None:
    if inventory.unexpected:
        log.info("Not loaded from %s: %s", source_dir, ", ".join(inventory.unexpected))
    errors = {
        "missing": inventory.missing,
        "unreadable": inventory.unreadable,
        "empty": inventory.empty,
    }
    if any(errors.values()):
        error_summary = "; ".join(
            f"{error_type}: {', '.join(names)}"
            for error_type, names in errors.items()
            if names
        )
        raise DeliveryError(
            f"The delivery in {source_dir} cannot be loaded ({error_summary})"
        )


def _bronze_table_name(source: str) -> str:
    return f"bronze/{source}"
