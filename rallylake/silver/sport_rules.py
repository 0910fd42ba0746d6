"""Sport-specific business rule checks across clean entities. They report violations and never modify rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylake.operators.joins import left_join_all, join_dimension
from rallylake.silver.cross_checks import (
    active_rosters,
    evaluate_checks,
    summarize_checks,
)
from rallylake.silver.enrich import with_home_region
from rallylake.sources.release import CleanRelease

SEVERITIES = {
    "early_play": "WARNING",
    "team_country": "ERROR",
    "team_division": "ERROR",
    "member_status": "WARNING",
    "game_ending": "ERROR",
    "series_ending": "ERROR",
}

# Number of games required to win a match in each format.
GAMES_TO_WIN = {"SINGLE_GAME": 1, "BEST_OF_3": 2, "BEST_OF_5": 3}


def run_sport_checks(release: CleanRelease) -> DataFrame:
    """Check for play before registration, invalid team composition, and invalid final game and series scores."""
    games = release.table("match_games").dropna(
        subset=["team_one_score", "team_two_score", "target_score", "win_by"]
    )
    max_score, min_score = (
        f"bigint({func}(team_one_score, team_two_score))"
        for func in ("greatest", "least")
    )
    return summarize_checks(
        SEVERITIES,
        _check_play_before_registration(release),
        _check_team_composition(release),
        evaluate_checks(
            games,
            game_ending=f"{max_score} <> greatest(target_score, {min_score} + win_by)",
        ),
        _check_series_endings(release),
    )


def _check_play_before_registration(release: CleanRelease) -> DataFrame:
    players, registrations, matches, sides, slots = release.tables(
        "players", "registrations", "matches", "match_sides", "match_players"
    )
    dated_sides = join_dimension(
        sides, matches.selectExpr("id AS match_id", "match_date"), "match_id", "inner"
    )
    dated_slots = join_dimension(
        slots, dated_sides.selectExpr("id AS side_id", "match_date"), "side_id", "inner"
    )
    debuts = dated_slots.groupBy("player_id").agg(F.min("match_date").alias("debut"))
    first_registrations = (
        registrations.groupBy("player_id")
        .agg(F.min("start_date").alias("since"))
        .dropna()
    )
    player_dates = left_join_all(
        first_registrations.join(players, "player_id", "left_semi"), "player_id", debuts
    )
    return evaluate_checks(
        player_dates.withColumnRenamed("player_id", "id"), early_play="debut < since"
    )


def _check_team_composition(release: CleanRelease) -> DataFrame:
    players = with_home_region(*release.tables("players", "regions"))
    teams = active_rosters(release).filter("players = 2")
    for slot in ("one", "two"):
        member = players.selectExpr(
            f"player_id AS player_{slot}",
            f"struct(country, gender, player_status) AS {slot}",
        )
        teams = join_dimension(teams, member, f"player_{slot}")
    return evaluate_checks(
        teams,
        team_country="country <> one.country OR country <> two.country",
        team_division="""CASE category
            WHEN 'MENS' THEN 'F' IN (one.gender, two.gender)
            WHEN 'WOMENS' THEN 'M' IN (one.gender, two.gender)
            WHEN 'MIXED' THEN one.gender = two.gender
        END""",
        member_status="(one.player_status = 'ACTIVE' AND two.player_status = 'ACTIVE') IS NOT TRUE",
    )


def _check_series_endings(release: CleanRelease) -> DataFrame:
    matches, games = release.tables("matches", "match_games")
    wins = games.groupBy(F.col("match_id").alias("id")).agg(
        F.expr("count_if(winning_team_number = 1) AS one"),
        F.expr("count_if(winning_team_number = 2) AS two"),
    )
    cases = " ".join(
        f"WHEN '{name}' THEN {count}" for name, count in GAMES_TO_WIN.items()
    )
    decided = matches.filter("winning_team_id IS NOT NULL")
    series = left_join_all(
        decided.selectExpr("id", f"CASE match_format {cases} END AS needed").dropna(),
        "id",
        wins,
    )
    return evaluate_checks(
        series.fillna(0), series_ending="greatest(one, two) <> needed OR one = two"
    )
