"""Diagnose whether match sides lose their team IDs upstream or during bronze ingestion."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylake.concurrency import run_concurrently
from rallylake.operators.joins import union_all
from rallylake.operators.keys import count_orphan_rows, sample_keys
from rallylake.plans.bronze import BRONZE_JOB, read_bronze_release
from rallylake.plans.ledger import require_successful_run
from rallylake.sources.catalog import MATCHES, SIDES
from rallylake.sources.lake import Lake
from rallylake.sources.lineage import Lineage
from rallylake.sources.logs import LogSpec
from rallylake.sources.release import RawRelease

log = logging.getLogger(__name__)

IDENTITY_MEASURES = LogSpec(
    "identity_measures",
    "layer string, measure string, bucket bigint, amount bigint",
    ("layer", "measure"),
)
IDENTITY_CONCLUSIONS = LogSpec(
    "identity_conclusions",
    "delivered_sides bigint, delivered_team_ids bigint, loaded_team_ids bigint, conclusion string, "
    "sides_without_team string",
    required=("conclusion",),
)


def measure_team_identity(sides_df: DataFrame, matches_df: DataFrame) -> DataFrame:
    """Count the sides that have a team ID, and the match winners that reference a team ID or a side ID.

    Returns ``measure``, ``bucket`` and ``amount``. The two ``_per_match`` measures are histograms; the others are
    totals in bucket 0.
    """
    per_match_df = sides_df.groupBy("match_id").agg(
        F.count("*").alias("sides"), F.count("team_id").alias("team_ids")
    )
    measure_dfs = [
        sides_df.selectExpr(
            "count(*) AS sides",
            "count(team_id) AS team_ids",
            "count(team_number) AS numbers",
        ).selectExpr(
            "stack(3, 'side_rows', 0L, sides, 'with_team_id', 0L, team_ids, 'with_team_number', 0L, numbers)"
        ),
        per_match_df.selectExpr(
            "stack(2, 'sides_per_match', sides, 'team_ids_per_match', team_ids) AS (measure, bucket)"
        )
        .groupBy("measure", "bucket")
        .count(),
    ]
    numbered_sides_df = sides_df.filter("team_number IS NOT NULL")
    for measure, column in (
        ("winner_by_team_id", "team_id"),
        ("winner_by_side_id", "id"),
    ):
        orphan_counts_df = count_orphan_rows(
            matches_df,
            ["id", "winning_team_id"],
            numbered_sides_df,
            ["match_id", column],
        )
        measure_dfs.append(
            orphan_counts_df.selectExpr(
                f"'{measure}'", "0L", "checked_rows - orphan_rows"
            )
        )
    return union_all(df.toDF("measure", "bucket", "amount") for df in measure_dfs)


def diagnose_team_identity(lake: Lake, source_dir: str) -> DataFrame:
    """Compare raw and bronze team ID counts, and log a conclusion with sample IDs to ``identity_conclusions``."""
    raw = RawRelease.from_folder(lake.spark, source_dir)
    bronze = read_bronze_release(lake, require_successful_run(lake, BRONZE_JOB).run_id)
    sides_by_layer = {"RAW": raw.rows(SIDES), "BRONZE": bronze.rows(SIDES)}
    run_id = Lineage("diagnose", lake.release).run_id

    measures_df = union_all(
        measure_team_identity(sides_df, raw.rows(MATCHES)).selectExpr(
            f"'{layer}' AS layer", "*"
        )
        for layer, sides_df in sides_by_layer.items()
    )
    logged_measures_df, sample_ids = run_concurrently(
        lake.spark,
        lambda: lake.append_log(IDENTITY_MEASURES, measures_df, run_id),
        lambda: sample_keys(
            sides_by_layer["BRONZE"].filter("team_id IS NULL AND id IS NOT NULL"),
            ["id"],
        ),
    )
    conclusion_df = logged_measures_df.selectExpr(
        "max(amount) FILTER (WHERE layer = 'RAW' AND measure = 'side_rows') AS delivered_sides",
        "max(amount) FILTER (WHERE layer = 'RAW' AND measure = 'with_team_id') AS delivered_team_ids",
        "max(amount) FILTER (WHERE layer = 'BRONZE' AND measure = 'with_team_id') AS loaded_team_ids",
        """CASE
            WHEN loaded_team_ids < delivered_team_ids THEN 'LOST_IN_LOAD'
            WHEN delivered_team_ids < delivered_sides THEN 'LOST_UPSTREAM'
            ELSE 'NO_LOSS'
        END AS conclusion""",
    ).withColumn("sides_without_team", F.lit(sample_ids))
    log.info(
        "Team identity: %s",
        lake.append_log(IDENTITY_CONCLUSIONS, conclusion_df, run_id).first().asDict(),
    )
    return logged_measures_df
