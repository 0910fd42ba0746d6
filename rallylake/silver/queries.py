"""Silver jobs that read from a delivery folder.

Each ``conform_`` job publishes one entity's silver and quarantine tables to the lake (a scratch lake by default) and
returns one row per distinct source row with its verdict. The views and checks run on the delivery's clean rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rallylake.silver import cross_checks, entities, sport_rules, views
from rallylake.silver.conform import (
    build_accepted_release,
    publish_entity,
    build_verdict_report,
)
from rallylake.silver.spec import ConformSpec
from rallylake.sources.lake import DEFAULT_RELEASE, Lake
from rallylake.sources.lineage import Lineage
from rallylake.sources.release import CleanRelease, RawRelease


def conform_batches(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Conform delivery batches and add calendar fields. The latest accepted batch sets the release date."""
    return _run_conform(spark, source_dir, lake, entities.BATCHES)


def conform_regions(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Conform regions, requiring a name and a standardized country code."""
    return _run_conform(spark, source_dir, lake, entities.REGIONS)


def conform_players(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Conform players, standardizing codes and deriving name, country and age at the release date."""
    return _run_conform(spark, source_dir, lake, entities.PLAYERS)


def conform_registrations(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Conform registrations, adding status, duration and a per-player sequence number."""
    return _run_conform(spark, source_dir, lake, entities.REGISTRATIONS)


def conform_assessments(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Conform skill assessments, casting values and rejecting unknown players and dates after the release date."""
    return _run_conform(spark, source_dir, lake, entities.ASSESSMENTS)


def conform_clubs(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Conform clubs, deduplicating the club attributes on membership rows to one record per club."""
    return _run_conform(spark, source_dir, lake, entities.CLUBS)


def conform_club_memberships(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Conform club memberships, flagging current and overlapping periods."""
    return _run_conform(spark, source_dir, lake, entities.CLUB_MEMBERSHIPS)


def conform_teams(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Conform teams, deriving the category from either the current or the legacy export schema."""
    return _run_conform(spark, source_dir, lake, entities.TEAMS)


def conform_team_memberships(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Conform team memberships, adding the court side and flagging current and overlapping periods."""
    return _run_conform(spark, source_dir, lake, entities.TEAM_MEMBERSHIPS)


def conform_matches(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Conform matches, resolving the winning team id to a side number."""
    return _run_conform(spark, source_dir, lake, entities.MATCHES)


def conform_match_sides(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Conform match sides, marking each as won or lost and warning if a match does not have exactly two."""
    return _run_conform(spark, source_dir, lake, entities.MATCH_SIDES)


def conform_match_players(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Conform participants, rejecting duplicates in a match and warning if not a team member on the match date."""
    return _run_conform(spark, source_dir, lake, entities.MATCH_PLAYERS)


def conform_match_games(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Conform games, validating scores against the winner and point share, and flagging close or extended games."""
    return _run_conform(spark, source_dir, lake, entities.MATCH_GAMES)


def active_player_directory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return active players with name, country, region and current teams."""
    return _read_view(
        spark, source_dir, views.active_players, views.current_memberships
    )


def current_team_memberships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the team memberships that cover the release date."""
    return _read_view(spark, source_dir, views.current_memberships)


def team_rosters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every team with its current roster."""
    return _read_view(spark, source_dir, views.team_rosters)


def match_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every match with both teams, the stated winner and the points."""
    return _read_view(spark, source_dir, views.match_results)


def player_match_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all match appearances for each player."""
    return _read_view(spark, source_dir, views.player_match_history)


def membership_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return team membership periods with overlap flags."""
    return views.membership_overlaps(CleanRelease.from_folder(spark, source_dir))


def roster_cross_checks(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Check rosters against teams and players, and log the results."""
    return _log_checks(
        lake or Lake(spark),
        cross_checks.run_roster_checks(CleanRelease.from_folder(spark, source_dir)),
    )


def competition_cross_checks(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Check matches against their sides, players and games, and log the results."""
    results = cross_checks.competition_checks(
        CleanRelease.from_folder(spark, source_dir)
    )
    return _log_checks(lake or Lake(spark), results)


def sport_rule_checks(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Check registrations, team composition and game and series outcomes, and log the results."""
    results = sport_rules.run_sport_checks(CleanRelease.from_folder(spark, source_dir))
    return _log_checks(lake or Lake(spark), results).drop("severity")


def _run_conform(
    spark: SparkSession, source_dir: str, lake: Lake | None, spec: ConformSpec
) -> DataFrame:
    raw = RawRelease.from_folder(spark, source_dir)
    lake = lake or Lake(spark)
    publish_entity(
        lake, spec, raw, build_accepted_release(raw), Lineage(spec.job, lake.release)
    )
    return build_verdict_report(lake, spec)


def _read_view(
    spark: SparkSession, source_dir: str, *views_to_publish: views.View
) -> DataFrame:
    view_names = views.publish_views(
        CleanRelease.from_folder(spark, source_dir), DEFAULT_RELEASE, views_to_publish
    )
    return spark.table(view_names[0])


def _log_checks(lake: Lake, results: DataFrame) -> DataFrame:
    return lake.append_log(
        cross_checks.CROSS_CHECK_RESULTS,
        results,
        Lineage("cross_checks", lake.release).run_id,
    )
