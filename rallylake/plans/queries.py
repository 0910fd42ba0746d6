"""End-to-end jobs that read a delivery folder and build any prerequisite layers first.

Tables are written to ``<output_dir>/<release>``, or to scratch space if ``output_dir`` is not set. To run a single
layer on existing tables, use the other modules in this package or the CLI.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from rallylake.plans.bronze import ingest
from rallylake.plans.certify import FINDINGS, certify
from rallylake.plans.dashboards import publish_selection_dashboards
from rallylake.plans.diagnose import diagnose_team_identity
from rallylake.plans.drill import simulate_check_crash, simulate_build_recovery
from rallylake.plans.ledger import require_successful_run
from rallylake.plans.release_catalog import (
    MATCH_KEYS,
    collect_silver_object_stats,
    publish_silver,
)
from rallylake.plans.runs import QUALITY_RESULTS
from rallylake.silver.catalog_views import MATCH_RESULTS
from rallylake.sources.catalog import SIDES
from rallylake.sources.lake import DEFAULT_RELEASE, Lake
from rallylake.sources.metastore import Namespace
from rallylake.sources.release import RawRelease
from rallylake.sources.scratch import new_scratch_location


def ingest_raw_release(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    release: str = DEFAULT_RELEASE,
) -> DataFrame:
    """Ingest the delivery into bronze tables and verify that no data was lost or changed."""
    return ingest(Lake(spark, output_dir, release), source_dir)


def certify_raw_release(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    release: str = DEFAULT_RELEASE,
) -> DataFrame:
    """Score the delivery on eight quality pillars and decide whether it is fit for use."""
    return certify(Lake(spark, output_dir, release), source_dir)


def certification_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Certify the delivery in a scratch lake and return the rule failures and warnings with their evidence."""
    lake = Lake(spark)
    certify(lake, source_dir)
    return lake.read_log(FINDINGS).drop("run_id")


def certification_crash_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Simulate recovery from a crashed check in a scratch lake.

    The first certification fails and leaves the quality gate closed; the rerun produces a decision.
    """
    return simulate_check_crash(Lake(spark), source_dir)


def diagnose_team_identity_loss(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the match sides into a scratch lake and check whether team IDs are lost upstream or during ingestion."""
    lake = Lake(spark)
    ingest(lake, source_dir, [SIDES])
    return diagnose_team_identity(lake, source_dir)


def restart_stopped_build(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate recovery: fail an assessments build just before the players table is published, then rerun it."""
    location = output_dir or new_scratch_location(spark, "drill")
    return simulate_build_recovery(
        spark, source_dir, location, ["assessments"], stop_at="players"
    )
