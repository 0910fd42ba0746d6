"""Team and partnership features, computed from match sides with a ``resolved_team_id`` column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallylake.functions.scoring import weighted_mean, smoothed_win_rate, snap_to_zero
from rallylake.gold import form
from rallylake.gold.as_of import (
    RECENT_WINDOW,
    WINDOWS,
    AsOf,
    MergeableAggregate,
    combine_career_and_recent_features,
    count_where,
    build_window_grid,
)
from rallylake.gold.resolution import PAIR_KEY
from rallylake.operators.joins import left_join_all, join_dimension

MIN_TEAM_MATCHES = 3
UNATTRIBUTED_DISCOUNT = 0.6


def form_features(teams: DataFrame, sides: DataFrame, as_of: AsOf) -> DataFrame:
    """Compute result, consistency, close-match and deciding-game features per team and evidence window."""
    key_cols = as_of.key("team_id", "evidence_window")
    matches_df = _key_by_resolved_team(sides)
    results_df = as_of.window_totals(
        matches_df,
        ["team_id"],
        **form.RESULT_AGGREGATES,
        close_matches=count_where("close_games > 0"),
        close_wins=count_where("close_games > 0 AND won"),
        deciders=count_where("deciding_game"),
        decider_wins=count_where("deciding_game AND won"),
        attributable=MergeableAggregate("attributable", "max"),
    ).withColumns({**form.build_result_measures(), "reliability": _reliability_score()})
    consistency_df = form.compute_point_share_stats(
        matches_df, "team_id", as_of
    ).select(
        *key_cols,
        form.consistency_score(winning=50.0, steadiness=25.0, resilience=25.0),
    )
    features_df = left_join_all(
        build_window_grid(teams, "team_id", as_of), key_cols, results_df, consistency_df
    )
    return features_df.fillna(0, ["match_count", "reliability"]).select(
        *key_cols,
        "match_count",
        "win_rate",
        "schedule_strength",
        "above_expectation",
        smoothed_win_rate("wins", "match_count").alias("shrunk_win_rate"),
        F.expr("try_divide(close_wins, close_matches) AS close_win_rate"),
        F.expr("try_divide(decider_wins, deciders) AS decider_win_rate"),
        "consistency",
        "duration_days",
        "reliability",
    )


def evidence(teams: DataFrame, sides: DataFrame, as_of: AsOf) -> DataFrame:
    """Compute each team's selection inputs: ``active``, ``match_count``, ``recently_active`` and ``reliability``."""
    key_cols = as_of.key("team_id")
    totals_df = as_of.totals(
        _key_by_resolved_team(sides),
        "match_date",
        ["team_id"],
        match_count=count_where(),
        last_match=MergeableAggregate("match_date", "max"),
        attributable=MergeableAggregate("attributable", "max"),
    )
    return (
        left_join_all(
            as_of.each(teams).selectExpr(
                *key_cols, "team_status <=> 'ACTIVE' AS active"
            ),
            key_cols,
            totals_df,
        )
        .fillna(0, ["match_count"])
        .withColumn("attributable", F.expr("attributable AND active"))
        .withColumn(
            "recently_active",
            (as_of.age("last_match") <= WINDOWS[RECENT_WINDOW]).eqNullSafe(True),
        )
        .select(
            *key_cols,
            "active",
            "match_count",
            "recently_active",
            _reliability_score().alias("reliability"),
        )
    )


def career_form(features: DataFrame, as_of: AsOf) -> DataFrame:
    """Combine career and recent features into one row per team."""
    return combine_career_and_recent_features(features, as_of.key("team_id"))


def partnership_effectiveness(
    sides: DataFrame, activity: DataFrame, as_of: AsOf
) -> DataFrame:
    """Compute partnership metrics. ``synergy`` is the pair's win rate minus the mean of their individual win rates.

    A partnership is keyed by the side's resolved team, falling back to its player pair when there is none.
    """
    fallback_keys = {
        f"lone_{name}": F.expr(f"if(resolved_team_id IS NULL, {name}, NULL)")
        for name in PAIR_KEY
    }
    partnerships_df = as_of.totals(
        sides.withColumns(fallback_keys),
        "match_date",
        ["resolved_team_id", *fallback_keys],
        **{name: MergeableAggregate(name, "max") for name in PAIR_KEY},
        **form.RESULT_AGGREGATES,
    ).withColumns(
        {**form.build_result_measures(), "idle_days": as_of.age("last_match")}
    )
    career_rates_df = activity.selectExpr(
        *as_of.key("player_id"), "try_divide(wins, match_count) AS rate"
    )
    for player_col in PAIR_KEY:
        player_rates_df = career_rates_df.withColumnsRenamed(
            {"player_id": player_col, "rate": f"{player_col}_rate"}
        )
        partnerships_df = join_dimension(
            partnerships_df, player_rates_df, as_of.key(player_col)
        )
    mean_player_rate = weighted_mean({"player_one_rate": 1.0, "player_two_rate": 1.0})
    return partnerships_df.select(
        F.expr(
            "coalesce(string(resolved_team_id), concat_ws(':', player_one, player_two)) AS partnership_key"
        ),
        *as_of.key(),
        F.col("resolved_team_id").alias("team_id"),
        "player_one",
        "player_two",
        "match_count",
        "win_rate",
        smoothed_win_rate("wins", "match_count").alias("shrunk_win_rate"),
        "above_expectation",
        snap_to_zero(F.col("win_rate") - mean_player_rate).alias("synergy"),
        "duration_days",
        "idle_days",
    )


def _key_by_resolved_team(sides: DataFrame) -> DataFrame:
    return sides.filter("resolved_team_id IS NOT NULL").withColumn(
        "team_id", F.col("resolved_team_id")
    )


def _reliability_score() -> Column:
    return F.expr(
        f"100 * least(1D, match_count / {MIN_TEAM_MATCHES}) * if(attributable, 1D, {UNATTRIBUTED_DISCOUNT}D)"
    )
