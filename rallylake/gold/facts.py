"""Match validation, and fact tables at the match, side and player grain.

Slots, sides and games are each aggregated to one row per parent before joining, so every join here is one-to-one.
A validated match row contains both of its sides, so the side and player facts are exploded from it without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylake.functions.calendar import day_literal
from rallylake.functions.scoring import elo_win_probability
from rallylake.gold.as_of import VALIDITY_COLUMNS, AsOf
from rallylake.operators.joins import left_join_all
from rallylake.silver.entities import CLOSE_GAME_MARGIN

_SIDE_FIELDS = (
    "side_id",
    "team_id",
    "team_rating",
    "player_one",
    "player_two",
    "rating_one",
    "rating_two",
)


def matches_until(matches: DataFrame, cutoff: AsOf | None) -> DataFrame:
    """Select the match columns used by analytics and filter out matches after the cutoff."""
    selected_df = matches.selectExpr(
        "id AS match_id", "match_date", "batch_id", "winning_team_id"
    )
    return (
        selected_df.filter(
            F.isnull("match_date") | (F.col("match_date") <= day_literal(cutoff.day))
        )
        if cutoff
        else selected_df
    )


def player_attributes(players: DataFrame) -> DataFrame:
    attribute_cols = (
        "name",
        "gender",
        "country",
        "home_region_id",
        "rating",
        "confidence_score",
        "player_status",
    )
    return players.select("player_id", *attribute_cols, *_get_validity_columns(players))


def team_attributes(teams: DataFrame) -> DataFrame:
    attribute_cols = (
        "country",
        "category",
        "team_type",
        "team_status",
        "formation_date",
        "dissolution_date",
    )
    return teams.selectExpr(
        "id AS team_id", *attribute_cols, *_get_validity_columns(teams)
    )


def side_lineups(sides: DataFrame, slots: DataFrame) -> DataFrame:
    """Return each side with its distinct player count, and its lowest and highest player IDs with their ratings."""
    side_players_df = (
        slots.filter("side_id IS NOT NULL AND player_id IS NOT NULL")
        .groupBy("side_id", "player_id")
        .agg(F.max("player_rating").alias("rating"))
        .groupBy("side_id")
        .agg(
            F.expr("count(*) AS player_count"),
            F.expr("min(player_id) AS player_one"),
            F.expr("max(player_id) AS player_two"),
            F.expr("min_by(rating, player_id) AS rating_one"),
            F.expr("max_by(rating, player_id) AS rating_two"),
        )
    )
    side_attributes_df = sides.selectExpr(
        "id AS side_id", "match_id", "team_number", "team_id", "team_rating"
    )
    return left_join_all(side_attributes_df, "side_id", side_players_df)


def judge_matches(
    matches: DataFrame, lineups: DataFrame, games: DataFrame
) -> DataFrame:
    """Validate each match and set its ``status`` to PLAYED, or to the first reason it is excluded from analytics.

    A played match has a ``winner`` and its two sides in the structs ``one`` and ``two``. The winner is the stated
    winner, falling back to the side that won more games; ``winner_stated`` indicates which was used.
    """
    pivoted_sides_df = (
        lineups.filter("player_count > 0")
        .groupBy("match_id")
        .agg(
            F.expr("count(*) AS side_count"),
            F.expr("every(player_count = 2) AS in_pairs"),
            *(
                F.expr(
                    f"max(if(team_number = {team_number}, {name}, NULL)) AS {name}_{team_number}"
                )
                for team_number in (1, 2)
                for name in _SIDE_FIELDS
            ),
        )
    )

    def build_side_struct(team_number: int) -> str:
        return f"struct({', '.join(f'{name}_{team_number} AS {name}' for name in (*_SIDE_FIELDS, 'games', 'points'))})"

    return (
        left_join_all(matches, "match_id", pivoted_sides_df, _aggregate_games(games))
        .selectExpr(
            "*",
            """CASE
                WHEN team_id_1 <=> team_id_2 THEN NULL
                WHEN team_id_1 = winning_team_id THEN 1
                WHEN team_id_2 = winning_team_id THEN 2
            END AS stated_winner""",
            "CASE WHEN games_1 > games_2 THEN 1 WHEN games_2 > games_1 THEN 2 END AS game_winner",
            """player_one_1 IN (player_one_2, player_two_2)
                OR player_two_1 IN (player_one_2, player_two_2) AS plays_both_sides""",
        )
        .selectExpr(
            "match_id",
            "match_date",
            "batch_id",
            """CASE
                WHEN match_date IS NULL THEN 'NO_DATE'
                WHEN side_id_1 IS NULL OR side_id_2 IS NULL OR side_count <> 2 THEN 'BAD_SIDES'
                WHEN NOT in_pairs OR plays_both_sides THEN 'BAD_PLAYERS'
                WHEN game_count IS NULL THEN 'NO_GAMES'
                WHEN stated_winner IS NULL AND game_winner IS NULL THEN 'NO_WINNER'
                WHEN stated_winner <> game_winner THEN 'WINNER_CONFLICT'
                ELSE 'PLAYED'
            END AS status""",
            "if(status = 'PLAYED', coalesce(stated_winner, game_winner), NULL) AS winner",
            "if(status = 'PLAYED', stated_winner IS NOT NULL, NULL) AS winner_stated",
            "close_games",
            "game_count >= 3 AND games_1 > 0 AND games_2 > 0 AS deciding_game",
            f"{build_side_struct(1)} AS one",
            f"{build_side_struct(2)} AS two",
        )
    )


def played_matches(judged: DataFrame) -> DataFrame:
    return judged.filter("status = 'PLAYED'").drop("status")


def match_sides(played: DataFrame) -> DataFrame:
    """Return two rows per played match, one per side, with its players, opponent, result, games and points."""
    return _build_match_sides(played).drop("rating_one", "rating_two")


def player_matches(played: DataFrame) -> DataFrame:
    """Return four rows per played match, one per player, with their partner, result and source ratings."""
    return (
        _build_match_sides(played)
        .selectExpr("*", "explode(array(true, false)) AS is_first")
        .selectExpr(
            "match_id",
            "if(is_first, player_one, player_two) AS player_id",
            "if(is_first, player_two, player_one) AS partner_id",
            "side_id",
            "team_number",
            "match_date",
            "won",
            "games_won",
            "games_lost",
            "point_share",
            "points_for - points_against AS point_difference",
            "opponent_rating",
            "expected",
            "if(is_first, rating_one, rating_two) AS player_rating",
            "if(is_first, rating_two, rating_one) AS partner_rating",
        )
    )


def _get_validity_columns(df: DataFrame) -> list[str]:
    return [name for name in VALIDITY_COLUMNS if name in df.columns]


def _aggregate_games(games: DataFrame) -> DataFrame:
    """Aggregate valid games per match. A game is valid if it has no winner or its winner has the higher score."""
    valid_games_df = games.filter("""winning_team_number IS NULL
        OR (winning_team_number = 1 AND team_one_score > team_two_score)
        OR (winning_team_number = 2 AND team_two_score > team_one_score)""")
    return valid_games_df.groupBy("match_id").agg(
        F.expr("count(*) AS game_count"),
        F.expr("count_if(winning_team_number = 1) AS games_1"),
        F.expr("count_if(winning_team_number = 2) AS games_2"),
        F.expr("coalesce(sum(team_one_score), 0) AS points_1"),
        F.expr("coalesce(sum(team_two_score), 0) AS points_2"),
        F.expr(
            f"count_if(abs(bigint(team_one_score) - team_two_score) <= {CLOSE_GAME_MARGIN}) AS close_games"
        ),
    )


def _build_match_sides(played: DataFrame) -> DataFrame:
    def side_field(name: str, alias: str | None = None) -> str:
        return f"if(team_number = 1, one.{name}, two.{name}) AS {alias or name}"

    def opponent_field(name: str, alias: str) -> str:
        return f"if(team_number = 1, two.{name}, one.{name}) AS {alias}"

    sides_df = played.selectExpr("*", "explode(array(1, 2)) AS team_number").selectExpr(
        "match_id",
        "team_number",
        side_field("side_id"),
        "match_date",
        side_field("team_id"),
        side_field("team_rating"),
        opponent_field("team_id", "opponent_team_id"),
        opponent_field("team_rating", "opponent_rating"),
        side_field("player_one"),
        side_field("player_two"),
        side_field("rating_one"),
        side_field("rating_two"),
        "winner = team_number AS won",
        side_field("games", "games_won"),
        opponent_field("games", "games_lost"),
        side_field("points", "points_for"),
        opponent_field("points", "points_against"),
        "try_divide(points_for, points_for + points_against) AS point_share",
        "close_games",
        "deciding_game",
    )
    return sides_df.withColumn(
        "expected", elo_win_probability("team_rating", "opponent_rating")
    )
