"""Player features: form, consistency, partner context, assessment trends and development."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylake.functions.scoring import assign_band, clamp, snap_to_zero
from rallylake.gold import form
from rallylake.gold.as_of import (
    AsOf,
    MergeableAggregate,
    count_where,
    mean,
    mean_aggregates,
    build_window_grid,
)
from rallylake.gold.trends import RollingMeasure
from rallylake.operators.joins import left_join_all

FORM_HALF_LIFE_DAYS = 60
TREND_DAYS = 180
PARTNERS_FOR_FULL_CREDIT = 3


def form_features(
    players: DataFrame, player_matches: DataFrame, as_of: AsOf
) -> DataFrame:
    """Compute win rates, schedule strength and performance against expectation per player and evidence window."""
    key_cols = as_of.key("player_id", "evidence_window")
    window_stats = as_of.window_totals(
        player_matches,
        ["player_id"],
        **form.RESULT_AGGREGATES,
        **mean_aggregates("point_share"),
        games_taken=MergeableAggregate("games_won"),
        games=MergeableAggregate("games_won + games_lost"),
        upsets=count_where("won AND expected < 0.5"),
        favorite_losses=count_where("NOT won AND expected > 0.5"),
        won_weight=MergeableAggregate(
            "if(won, 1D, 0D)", half_life_days=FORM_HALF_LIFE_DAYS
        ),
        all_weight=MergeableAggregate("1D", half_life_days=FORM_HALF_LIFE_DAYS),
    ).withColumns(form.build_result_measures())
    return (
        left_join_all(
            build_window_grid(players, "player_id", as_of), key_cols, window_stats
        )
        .fillna(0, ["match_count", "wins"])
        .select(
            *key_cols,
            "match_count",
            "wins",
            "win_rate",
            F.expr("try_divide(games_taken, games) AS game_win_rate"),
            mean("point_share").alias("avg_point_share"),
            "schedule_strength",
            "above_expectation",
            F.expr("try_divide(upsets, wins) AS upset_rate"),
            F.expr(
                "try_divide(favorite_losses, match_count - wins) AS favorite_loss_rate"
            ),
            F.expr("try_divide(won_weight, all_weight) AS weighted_win_rate"),
        )
    )


def consistency(
    players: DataFrame, player_matches: DataFrame, as_of: AsOf
) -> DataFrame:
    """Compute point share variability and a consistency score per player and evidence window."""
    key_cols = as_of.key("player_id", "evidence_window")
    point_share_stats = form.compute_point_share_stats(
        player_matches, "player_id", as_of
    )
    evidence_band = assign_band(
        "match_count",
        {"SUFFICIENT": form.MIN_MATCHES_FOR_CONSISTENCY, "LIMITED": 1},
        "NONE",
    )
    return (
        left_join_all(
            build_window_grid(players, "player_id", as_of), key_cols, point_share_stats
        )
        .fillna(0, ["match_count"])
        .select(
            *key_cols,
            "match_count",
            "share_stddev",
            "worst_quartile",
            form.consistency_score(winning=45.0, steadiness=35.0, resilience=20.0),
            evidence_band.alias("evidence"),
        )
    )


def partner_context(
    players: DataFrame, player_matches: DataFrame, as_of: AsOf
) -> DataFrame:
    """Compute partner count, main partner share and partner-adjusted win rate per player and evidence window."""
    key_cols = as_of.key("player_id", "evidence_window")
    partner_stats = (
        as_of.window_totals(
            player_matches,
            ["player_id", "partner_id"],
            matches=count_where(),
            wins=count_where("won"),
        )
        .groupBy(*key_cols)
        .agg(
            F.expr("sum(matches) AS match_count"),
            F.expr("count(*) AS partner_count"),
            F.expr("max(matches) / sum(matches) AS main_partner_share"),
            F.expr(
                f"if(count(*) >= 2, sum(wins) / sum(matches) * least(1D, count(*) / {PARTNERS_FOR_FULL_CREDIT}), NULL)"
            ).alias("partner_adjusted"),
        )
    )
    return left_join_all(
        build_window_grid(players, "player_id", as_of), key_cols, partner_stats
    ).fillna(0, ["match_count", "partner_count"])


def assessment_trends(
    players: DataFrame, assessments: DataFrame, as_of: AsOf
) -> DataFrame:
    """Return each player's latest skill assessment and the change in value and confidence over ``TREND_DAYS``."""
    key_cols = as_of.key("player_id")
    assessment_struct = (
        "struct(assessment_date, id, assessment_value, confidence_score)"
    )
    assessment_stats = as_of.measures(
        assessments,
        "assessment_date",
        ["player_id"],
        recent_count=RollingMeasure("1L", "sum", TREND_DAYS),
        latest=RollingMeasure(assessment_struct, "max"),
        earliest=RollingMeasure(assessment_struct, "min", TREND_DAYS),
        value_slope=RollingMeasure("assessment_value", "slope", TREND_DAYS),
    )
    return left_join_all(
        as_of.each(players).select(*key_cols), key_cols, assessment_stats
    ).select(
        *key_cols,
        F.expr("coalesce(recent_count, 0) AS recent_count"),
        F.expr("latest.assessment_value AS latest_value"),
        F.expr("latest.confidence_score AS latest_confidence"),
        snap_to_zero(
            F.expr("latest.assessment_value - earliest.assessment_value")
        ).alias("value_change"),
        snap_to_zero(
            F.expr("latest.confidence_score - earliest.confidence_score")
        ).alias("confidence_change"),
        "value_slope",
    )


def development(
    trends: DataFrame, history: DataFrame, registrations: DataFrame, as_of: AsOf
) -> DataFrame:
    """Compute player development features. ``momentum`` (0-100) scores gains in rating, assessments and experience."""
    key_cols = as_of.key("player_id")
    rating_stats = as_of.measures(
        history,
        "rating_date",
        ["player_id"],
        days_played=RollingMeasure("1L"),
        latest=RollingMeasure("rating", "max_by"),
        earliest=RollingMeasure("rating", "min_by"),
        earliest_90=RollingMeasure("rating", "min_by", 90),
        earliest_180=RollingMeasure("rating", "min_by", TREND_DAYS),
        rating_slope=RollingMeasure("rating", "slope", TREND_DAYS),
        matches=RollingMeasure("match_count", "max"),
        matches_before=RollingMeasure("match_count", "max", min_age=TREND_DAYS),
    )
    progress = rating_stats.selectExpr(
        *key_cols,
        "latest - earliest_90 AS change_90",
        "latest - earliest_180 AS change_180",
        "if(days_played > 1, latest - earliest, NULL) AS change_total",
        "rating_slope",
        "matches - matches_before AS experience_growth",
    )
    tenure = as_of.each(
        registrations.groupBy("player_id")
        .agg(F.min("start_date").alias("since"))
        .dropna()
    )
    tenure = tenure.select(
        *key_cols, F.greatest(as_of.age("since"), F.lit(0)).alias("days_registered")
    )
    momentum = (
        40.0 * clamp(F.col("change_180") / 100.0)
        + 25.0 * clamp("value_change")
        + 20.0 * clamp(F.col("confidence_change") / 0.5)
        + 15.0 * clamp(F.col("experience_growth") / 10.0)
    )
    return left_join_all(trends, key_cols, progress, tenure).select(
        *progress.columns, "days_registered", momentum.alias("momentum")
    )
