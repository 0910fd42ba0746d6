"""Reporting views over clean entities."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylake.functions.calendar import period_contains, day_literal
from rallylake.functions.reading import single_spaced
from rallylake.operators.joins import left_join_all, join_dimension
from rallylake.silver.enrich import (
    COURT_SIDE,
    flag_team_overlaps,
    summarize_sides,
    with_home_region,
)
from rallylake.sources.release import CleanRelease

View = Callable[[CleanRelease], DataFrame]


def current_memberships(release: CleanRelease) -> DataFrame:
    """Return the team memberships in effect on the release date."""
    memberships, _ = release.tables("team_memberships", "batches")
    return memberships.filter(
        period_contains("joined_date", "left_date", day_literal(release.release_date()))
    ).selectExpr(
        "id AS membership_id",
        "team_id",
        "player_id",
        f"{COURT_SIDE} AS court_side",
        "joined_date",
        "left_date",
    )


def active_players(release: CleanRelease) -> DataFrame:
    """Return active players with their name, country, region and number of current teams."""
    players, regions = release.tables("players", "regions")
    team_counts = (
        current_memberships(release)
        .groupBy("player_id")
        .agg(F.count_distinct("team_id").alias("teams"))
    )
    return left_join_all(
        with_home_region(players.filter("player_status = 'ACTIVE'"), regions),
        "player_id",
        team_counts,
    ).selectExpr(
        "player_id",
        "name",
        f"{single_spaced('name')} AS plain_name",
        "country",
        "gender",
        "rating",
        "region_name",
        "coalesce(teams, 0) AS current_teams",
    )


def team_rosters(release: CleanRelease) -> DataFrame:
    """Return each team with an array of its current memberships, flagged unless there are exactly two."""
    teams, players = release.tables("teams", "players")
    members = join_dimension(
        current_memberships(release), players.select("player_id", "name"), "player_id"
    )
    rosters = members.groupBy("team_id").agg(
        F.expr(
            "sort_array(collect_list(struct(player_id, membership_id, name, court_side))) AS members"
        )
    )
    return left_join_all(
        teams.selectExpr("id AS team_id", "category"), "team_id", rosters
    ).selectExpr(
        "team_id",
        "category",
        "coalesce(members, array()) AS roster",
        "bigint(size(roster)) AS roster_size",
        "if(roster_size = 2, 'OK', 'WARNING') AS roster_status",
    )


def match_results(release: CleanRelease) -> DataFrame:
    """Return one row per match, even if incomplete, with teams, reported winner, point totals, region and batch."""
    matches, sides, games, regions, batches = release.tables(
        "matches", "match_sides", "match_games", "regions", "batches"
    )
    scores = games.groupBy("match_id").agg(
        F.expr("count(*) AS games"),
        F.expr("sum(team_one_score) AS one"),
        F.expr("sum(team_two_score) AS two"),
    )
    enriched_matches = _enrich_matches(matches, sides, scores, regions)
    return join_dimension(
        enriched_matches, batches.selectExpr("id AS batch_id", "batch_date"), "batch_id"
    ).selectExpr(
        "match_id",
        "match_date",
        "match_type",
        "team_one_id",
        "team_two_id",
        "winner",
        "coalesce(games, 0) AS game_count",
        "coalesce(one, 0) AS team_one_points",
        "coalesce(two, 0) AS team_two_points",
        "region_name",
        "batch_date",
    )


def player_match_history(release: CleanRelease) -> DataFrame:
    """Return one row per player appearance, with team, opponent and result."""
    matches, sides, slots, players, regions = release.tables(
        "matches", "match_sides", "match_players", "players", "regions"
    )
    # The opponent is the other side with the lowest id, so only the first two sides of each match are needed.
    first_two_sides = (
        sides.withColumn(
            "place", F.expr("row_number() OVER (PARTITION BY match_id ORDER BY id)")
        )
        .filter("place <= 2")
        .groupBy("match_id")
        .agg(
            F.expr("min(id) AS first_side_id"),
            F.expr("max(team_id) FILTER (WHERE place = 1) AS first_team_id"),
            F.expr("max(team_id) FILTER (WHERE place = 2) AS second_team_id"),
        )
    )
    enriched_matches = _enrich_matches(matches, sides, first_two_sides, regions)
    results = join_dimension(sides, enriched_matches, "match_id", "inner").selectExpr(
        "id AS side_id",
        "match_id",
        "match_date",
        "region_name",
        "team_id",
        "if(id = first_side_id, second_team_id, first_team_id) AS opponent_team_id",
        "CASE WHEN team_number = winner THEN 'WIN' WHEN team_number <> winner THEN 'LOSS' END AS result",
    )
    appearances = join_dimension(
        slots.selectExpr("id AS slot_id", "side_id", "player_id"),
        results,
        "side_id",
        "inner",
    )
    named_appearances = join_dimension(
        appearances, players.select("player_id", "name"), "player_id"
    )
    return named_appearances.select(
        "slot_id", "player_id", "name", *results.columns[1:]
    )


def membership_overlaps(release: CleanRelease) -> DataFrame:
    """Flag membership periods that overlap the previous or any earlier period for the same player and team."""
    periods = release.table("team_memberships").select(
        "id", "team_id", "player_id", "joined_date", "left_date"
    )
    return flag_team_overlaps(periods.dropna(subset=["team_id", "player_id"]))


PUBLISHED_VIEWS = (
    active_players,
    current_memberships,
    team_rosters,
    match_results,
    player_match_history,
)


def publish_views(
    release: CleanRelease, release_name: str, views: Iterable[View] = PUBLISHED_VIEWS
) -> list[str]:
    """Register session-scoped temporary views named ``<release>_<view>`` and return their names."""
    views_by_name = {f"{release_name}_{view.__name__}": view for view in views}
    for name, view in views_by_name.items():
        view(release).createOrReplaceTempView(f"`{name}`")
    return list(views_by_name)


def _enrich_matches(
    matches: DataFrame,
    sides: DataFrame,
    match_aggregates: DataFrame,
    regions: DataFrame,
) -> DataFrame:
    match_summaries = left_join_all(
        matches, "id", summarize_sides(matches, sides)
    ).withColumnRenamed("id", "match_id")
    region_names = regions.selectExpr("id AS region_id", "region_name")
    return join_dimension(
        left_join_all(match_summaries, "match_id", match_aggregates),
        region_names,
        "region_id",
    )
