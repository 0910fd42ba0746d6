"""Point-in-time match features, computed only from data available before the match date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rallylake.functions.scoring import smoothed_win_rate, snap_to_zero
from rallylake.gold.analytics import Analytics
from rallylake.operators.joins import join_dimension
from rallylake.sources.release import CleanRelease

FEATURES = (
    "rating_diff",
    "experience_diff",
    "win_rate_diff",
    "form_diff",
    "together_diff",
)
FORM_DAYS = 90


def build_features_and_baseline(release: CleanRelease) -> tuple[DataFrame, DataFrame]:
    """Return the features and the rating baseline's predictions for a release's completed matches."""
    inputs = Analytics.split_forecasts, Analytics.player_matches
    forecasts_df, player_matches_df = Analytics(release, wanted=inputs).get_all(*inputs)
    return pre_match_features(forecasts_df, player_matches_df), forecasts_df


def pre_match_features(
    forecasts_df: DataFrame, player_matches_df: DataFrame
) -> DataFrame:
    """Compute side 1 minus side 2 for rating, experience, win rate, recent form and partnership experience."""
    player_features_df = join_dimension(
        player_matches_df,
        _build_player_histories(player_matches_df),
        ["player_id", "match_date"],
        "inner",
    )
    sides_df = player_matches_df.filter("player_id < partner_id")
    pair_features_df = join_dimension(
        sides_df,
        _build_pair_histories(sides_df),
        ["player_id", "partner_id", "match_date"],
        "inner",
    )
    return (
        forecasts_df.select(
            "match_id", "match_date", "split_name", "side_one_won", "rating_diff"
        )
        .withColumn("rating_diff", snap_to_zero(F.col("rating_diff")))
        .join(
            player_features_df.groupBy("match_id").agg(
                *map(_side_difference, ("experience", "win_rate", "form"))
            ),
            "match_id",
        )
        .join(
            pair_features_df.groupBy("match_id").agg(_side_difference("together")),
            "match_id",
        )
    )


def _build_player_histories(player_matches_df: DataFrame) -> DataFrame:
    """Compute each player's statistics prior to each match date. Aggregating by day bounds the window size."""
    daily_df = player_matches_df.groupBy("player_id", "match_date").agg(
        F.count("*").alias("matches"), F.count_if("won").alias("wins")
    )
    matches, wins = (
        _cumulative_sum(name, 1, "player_id") for name in ("matches", "wins")
    )
    older_matches, older_wins = (
        _cumulative_sum(name, FORM_DAYS + 1, "player_id")
        for name in ("matches", "wins")
    )
    return daily_df.select(
        "player_id",
        "match_date",
        F.log1p(matches).alias("experience"),
        smoothed_win_rate(wins, matches).alias("win_rate"),
        smoothed_win_rate(wins - older_wins, matches - older_matches).alias("form"),
    )


def _build_pair_histories(sides_df: DataFrame) -> DataFrame:
    daily_df = sides_df.groupBy("player_id", "partner_id", "match_date").count()
    return daily_df.withColumn(
        "together", F.log1p(_cumulative_sum("count", 1, "player_id", "partner_id"))
    ).drop("count")


def _cumulative_sum(
    value_column: str, lag_days: int, *partition_columns: str
) -> Column:
    window = Window.partitionBy(*partition_columns).orderBy(F.unix_date("match_date"))
    return F.coalesce(
        F.sum(value_column).over(
            window.rangeBetween(Window.unboundedPreceding, -lag_days)
        ),
        F.lit(0),
    )


def _side_difference(name: str) -> Column:
    side_one_avg, side_two_avg = (
        F.expr(f"avg({name}) FILTER (WHERE team_number = {team_number})")
        for team_number in (1, 2)
    )
    return snap_to_zero(side_one_avg - side_two_avg).alias(f"{name}_diff")
