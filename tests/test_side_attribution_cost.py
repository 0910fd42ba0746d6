"""Test the storage and shuffle cost of resolving match sides to teams."""

from rallylake.gold import resolution
from rallylake.gold.analytics import Analytics
from rallylake.sources.release import CleanRelease
from rallylake.sources.scratch import create_literal_df


def test_players_are_materialized_only_for_sides_needing_membership_lookup(spark):
    lineups_df = spark.range(100).selectExpr(
        "id AS side_id",
        "id AS match_id",
        "id AS team_id",
        "2L AS player_count",
        "1L AS player_one",
        "2L AS player_two",
    )
    matches_df = spark.range(100).selectExpr(
        "id AS match_id", "DATE '2024-06-01' AS match_date"
    )
    teams_df = create_literal_df(
        spark,
        [(team_id, None, None, "ACTIVE", None) for team_id in range(97)],
        "team_id long, formation_date date, dissolution_date date, team_status string, team_type string",
    )
    membership_periods_df = spark.range(1, 3).selectExpr(
        "5L AS team_id",
        "id AS player_id",
        "DATE '2024-01-01' AS first_day",
        "DATE '2024-12-31' AS last_day",
    )
    resolved_df = resolution.resolve_side_teams(
        lineups_df, matches_df, teams_df, membership_periods_df
    )

    assert sorted(
        row.side_id for row in resolved_df.filter("resolved_team_id = 5").collect()
    ) == [5, 97, 98, 99]
    materialized_df = spark.read.parquet(
        *(file for file in resolved_df.inputFiles() if "dated-sides" in file)
    )
    assert (
        materialized_df.count() == 100
        and materialized_df.filter("player_one IS NOT NULL").count() == 3
    )


def test_resolved_sides_are_materialized_without_unused_columns(spark, small_dir):
    analytics = Analytics(CleanRelease.from_folder(spark, small_dir))
    materialized_df = spark.read.parquet(*analytics.resolved_sides().inputFiles())
    assert materialized_df.count() == analytics.match_sides().count() > 0
    assert not {
        "match_id",
        "side_id",
        "opponent_team_id",
        "games_won",
        "points_for",
    } & set(materialized_df.columns)
