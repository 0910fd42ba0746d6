"""Entry points for running individual certification checks on a delivery directory."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rallylake.certification import (
    fitness,
    plausibility,
    snapshots,
    structure,
    turnover,
)
from rallylake.gold.analytics import Analytics
from rallylake.sources.catalog import SOURCES, TEAM_MEMBERSHIPS
from rallylake.sources.lake import Lake
from rallylake.sources.lineage import Lineage
from rallylake.sources.release import CleanRelease, RawRelease
from rallylake.sources.scratch import new_scratch_location, scratch_scope

log = logging.getLogger(__name__)


def schema_contract_check(
    spark: SparkSession,
    source_dir: str,
    lake: Lake | None = None,
    peer_snapshots: Sequence[str] = (),
) -> DataFrame:
    """Validate columns and types against the schema contract, log the schemas, and warn if peer releases differ."""
    raw = RawRelease.from_folder(spark, source_dir)
    lake = lake or Lake(spark)
    schemas = {
        layout.name: df.schema for layout, df in zip(SOURCES, raw.open(*SOURCES))
    }
    schemas_df = structure.describe_schemas(spark, schemas)
    lake.append_log(
        structure.SCHEMA_LOG, schemas_df, Lineage("schemas", lake.release).run_id
    )
    if peer_snapshots:
        peers_df = snapshots.read_snapshot(spark, *peer_snapshots)
        for row in snapshots.find_schema_mismatches(
            snapshots.compute_schema_hashes(raw), peers_df
        ).collect():
            log.warning(
                "The schema of %s differs from that of another release",
                row.source_table,
            )
    return structure.check_schemas(raw)


def primary_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check every source for null and duplicate primary keys."""
    return structure.check_primary_keys(RawRelease.from_folder(spark, source_dir))


def foreign_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check every declared foreign key for orphan rows."""
    return structure.check_foreign_keys(RawRelease.from_folder(spark, source_dir))


def match_structure_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count violations of each rule on sides, players, winners and games in the raw matches."""
    return structure.check_match_structure(RawRelease.from_folder(spark, source_dir))


def pair_identity_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find player pairs registered under more than one team id."""
    return structure.find_pair_identity_conflicts(
        RawRelease.from_folder(spark, source_dir).rows(TEAM_MEMBERSHIPS)
    )


def population_fitness_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that there are enough active players, teams, ratings and history."""
    return fitness.check_population(RawRelease.from_folder(spark, source_dir))


def candidate_team_depth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count active, viable (complete) and candidate (complete, with enough matches) teams per country and division."""
    return fitness.compute_candidate_team_depth(
        RawRelease.from_folder(spark, source_dir)
    )


def pathway_readiness_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that there is enough data for rankings, selections, tournaments and trend analyses."""
    results_df = fitness.check_pathway(RawRelease.from_folder(spark, source_dir))
    return results_df.selectExpr("rule", "bigint(observed) AS observed", "status")


def release_snapshot_metrics(
    spark: SparkSession, source_dir: str, snapshot_path: str | None = None
) -> DataFrame:
    """Write the release's JSON snapshot and return its metrics."""
    path = snapshot_path or f"{new_scratch_location(spark, 'snapshot')}/snapshot"
    return snapshots.get_snapshot_metrics(
        snapshots.write_snapshot(RawRelease.from_folder(spark, source_dir), path)
    )


def snapshot_player_turnover(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Store a snapshot of each delivery, then estimate player turnover and rating shifts from the snapshots alone."""
    store = turnover.get_snapshot_store(lake or Lake(spark))
    store.restate(
        turnover.build_monthly_snapshots(
            turnover.delivered_slots(CleanRelease.from_folder(spark, source_dir))
        )
    )
    return turnover.compare_snapshots(store.read())


def evidence_plausibility_profile(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Compute nine plausibility metrics for matches and players, and append them to the release metrics log."""
    release = CleanRelease.from_folder(spark, source_dir)
    lake = lake or Lake(spark)
    with scratch_scope(spark):
        played_df = Analytics(
            release, wanted=[Analytics.played_matches]
        ).played_matches()
        profile_df = plausibility.measure_plausibility(
            played_df, *release.tables("matches", "players")
        )
        metrics_df = profile_df.withColumnRenamed("observed", "amount")
        run_id = Lineage("plausibility", lake.release).run_id
        logged_df = lake.append_log(
            plausibility.PLAUSIBILITY_METRICS, metrics_df, run_id
        )
    return logged_df.selectExpr("metric", "evaluated", "amount AS observed")


def release_drift(
    spark: SparkSession, source_dir: str, prior_snapshot: str | None
) -> DataFrame:
    """Measure a delivery's drift from a prior release's snapshot. Without a snapshot, every metric has status WARN."""
    prior_df = (
        snapshots.read_snapshot(spark, prior_snapshot) if prior_snapshot else None
    )
    return snapshots.measure_drift(
        snapshots.compute_release_metrics(RawRelease.from_folder(spark, source_dir)),
        prior_df,
    )


def release_turnover(
    spark: SparkSession, snapshot: str, prior_snapshot: str
) -> DataFrame:
    """Estimate each source's gained and lost keys and its rating shifts, using only the two releases' snapshots."""
    return snapshots.measure_turnover(
        *(snapshots.read_snapshot(spark, path) for path in (snapshot, prior_snapshot))
    )
