"""Eligibility, score components and final scores of the teams that exist on the as-of date."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rallylake.functions.scoring import (
    weighted_mean,
    clamp,
    round_score,
    discount_by_confidence,
    concat_matching_labels,
)
from rallylake.gold.as_of import AsOf, MergeableAggregate, mean, mean_aggregates
from rallylake.gold.method import TEAM_COMPONENTS, ScoringConfig
from rallylake.gold.player_scores import filter_selectable_players
from rallylake.gold.risks import TEAM_RISKS, concat_risk_names, sum_risk_points
from rallylake.gold.team_features import MIN_TEAM_MATCHES
from rallylake.operators.joins import left_join_all, prepare_join_side, join_dimension
from rallylake.operators.percentiles import rank_percentiles

# Weight of each signal in a team's confidence score.
CONFIDENCE_WEIGHTS = {
    "reliability": 0.30,
    "player_confidence": 0.25,
    "data_confidence": 0.25,
    "side_confidence": 0.20,
}

MAX_PENALTY = 40.0
MIN_STRENGTH_SCORE = 70

_PLAYER_COLUMNS = ("player_one", "player_two")


def eligibility(
    teams: DataFrame,
    memberships: DataFrame,
    team_evidence: DataFrame,
    players: DataFrame,
    reliability: DataFrame,
    as_of: AsOf,
) -> DataFrame:
    """Classify each team that exists on the as-of date as ELIGIBLE, REVIEW_REQUIRED or INELIGIBLE, with reason codes.

    A member who is not a selectable player counts as unknown.
    """
    key_cols = as_of.key("team_id")
    is_not_current = (
        (F.col("formation_date") > as_of.column)
        | (F.col("dissolution_date") <= as_of.column)
        | F.expr(
            "formation_date IS NULL AND dissolution_date IS NULL AND NOT team_status <=> 'ACTIVE'"
        )
    )
    current_teams_df = as_of.each(teams.dropna(subset=["country", "category"])).filter(
        ~is_not_current.eqNullSafe(True)
    )
    enriched_df = left_join_all(
        current_teams_df,
        key_cols,
        _summarize_rosters(memberships, as_of),
        team_evidence.select(*key_cols, "match_count"),
    )
    enriched_df = enriched_df.fillna({"member_count": 0, "has_overlap": False})
    player_key_cols = as_of.key("player_id")
    selectable_df = reliability.join(
        prepare_join_side(
            as_of.each(filter_selectable_players(players)), player_key_cols
        ),
        player_key_cols,
        "left_semi",
    )
    for player_col in _PLAYER_COLUMNS:
        bands_df = selectable_df.selectExpr(
            *as_of.key(f"player_id AS {player_col}"), f"band AS {player_col}_band"
        )
        enriched_df = join_dimension(enriched_df, bands_df, as_of.key(player_col))

    evidence_sql = f"""CASE
        WHEN match_count = 0 THEN 'NONE'
        WHEN match_count >= {MIN_TEAM_MATCHES}
            AND player_one_band NOT IN ('LOW', 'MODERATE')
            AND player_two_band NOT IN ('LOW', 'MODERATE') THEN 'SUFFICIENT'
        ELSE 'LIMITED'
    END"""
    exclusion_rules = {
        "INVALID_MEMBERSHIP_COUNT": F.expr("member_count <> 2"),
        "AMBIGUOUS_TEAM_COMPOSITION": F.expr("has_overlap"),
        "UNKNOWN_PLAYER": F.expr("player_one_band IS NULL OR player_two_band IS NULL"),
        "NO_VALID_TEAM_ID": F.expr("match_count = 0"),
    }
    evaluated_df = enriched_df.withColumns(
        {
            "evidence": F.expr(evidence_sql),
            "reasons": F.nullif(concat_matching_labels(exclusion_rules), F.lit("")),
        }
    )
    return evaluated_df.selectExpr(
        *key_cols,
        "country",
        "category",
        "member_count",
        *_PLAYER_COLUMNS,
        "has_overlap",
        "evidence",
        "reasons",
        """CASE
            WHEN reasons IS NOT NULL THEN 'INELIGIBLE'
            WHEN evidence = 'LIMITED' THEN 'REVIEW_REQUIRED'
            ELSE 'ELIGIBLE'
        END AS eligibility""",
    )


def team_signals(
    eligible: DataFrame,
    partnerships: DataFrame,
    forecasts: DataFrame,
    team_evidence: DataFrame,
    confidence: DataFrame,
    resolved: DataFrame,
    as_of: AsOf,
) -> DataFrame:
    """Enrich the eligibility rows with every measure and confidence signal that does not depend on player scores."""
    key_cols = as_of.key("team_id")
    base_score = 50.0 * F.col("shrunk_win_rate") + 30.0 * clamp(0.5 + F.col("synergy"))
    partnership_scores_df = partnerships.select(
        *key_cols,
        (base_score + 20.0 * clamp(F.col("duration_days") / 365.0)).alias(
            "partnership"
        ),
    )
    unpivot_sql = "stack(2, team_one_id, probability, team_two_id, 1 - probability) AS (team_id, chance)"
    win_probability_df = as_of.totals(
        forecasts.selectExpr("match_date", unpivot_sql),
        "match_date",
        ["team_id"],
        **mean_aggregates("chance"),
    )
    attribution_df = as_of.totals(
        resolved.withColumnRenamed("resolved_team_id", "team_id"),
        "match_date",
        ["team_id"],
        **mean_aggregates("confidence"),
        attributable=MergeableAggregate("attributable", "max"),
    )
    return left_join_all(
        eligible,
        key_cols,
        partnership_scores_df,
        win_probability_df.select(*key_cols, mean("chance").alias("prediction")),
        attribution_df.select(
            *key_cols, mean("confidence").alias("side_confidence"), "attributable"
        ),
        team_evidence.select(*key_cols, "active", "reliability"),
        confidence.selectExpr(*key_cols, "score AS data_confidence"),
    ).withColumn("attributable", F.expr("attributable AND active"))


def place_among_peers(
    signals: DataFrame, player_cards: DataFrame, as_of: AsOf, method: ScoringConfig
) -> DataFrame:
    """Compute each team's confidence and penalty, and percentile-rank its other components by country and category."""
    components_df = _with_player_signals(signals, player_cards, as_of, method)
    percentile_cols = [name for name in TEAM_COMPONENTS if name != "confidence"]
    return rank_percentiles(
        components_df, as_of.key("country", "category"), "team_id", percentile_cols
    )


def components(placed: DataFrame, as_of: AsOf) -> DataFrame:
    return placed.select(*as_of.key("team_id"), *TEAM_COMPONENTS)


def final_score(weights: Mapping[str, float | Column]) -> Column:
    """Return the weighted mean of the components, discounted by confidence, minus the penalty."""
    return discount_by_confidence(weighted_mean(weights), "confidence") - F.col(
        "penalty"
    )


def scorecards(placed: DataFrame, as_of: AsOf, method: ScoringConfig) -> DataFrame:
    """Compute each team's selection score under the configured scenario, along with its strengths and risks."""
    strengths = concat_matching_labels(
        {name: round_score(name) >= MIN_STRENGTH_SCORE for name in TEAM_COMPONENTS}
    )
    return placed.select(
        *as_of.key("team_id"),
        "country",
        "category",
        "eligibility",
        "confidence",
        weighted_mean(method.team_weights).alias("raw_score"),
        "penalty",
        final_score(method.team_weights).alias("final_score"),
        strengths.alias("strengths"),
        F.col("risks").alias("top_risks"),
    )


def _with_player_signals(
    signals: DataFrame, player_cards: DataFrame, as_of: AsOf, method: ScoringConfig
) -> DataFrame:
    """Add the pair's mean ``player_strength`` and the team's ``confidence``, ``risks`` and ``penalty``."""
    for player_col in _PLAYER_COLUMNS:
        player_scores_df = player_cards.selectExpr(
            *as_of.key(f"player_id AS {player_col}"),
            f"current_score AS {player_col}_score",
            f"confidence AS {player_col}_trust",
        )
        signals = join_dimension(signals, player_scores_df, as_of.key(player_col))
    derived_cols = {
        "side_confidence": F.col("side_confidence") * method.side_confidence_scale,
        "player_strength": weighted_mean(
            {f"{player_col}_score": 1.0 for player_col in _PLAYER_COLUMNS}
        ),
        "player_confidence": weighted_mean(
            {f"{player_col}_trust": 1.0 for player_col in _PLAYER_COLUMNS}
        ),
    }
    return (
        signals.withColumns(derived_cols)
        .withColumn("confidence", weighted_mean(CONFIDENCE_WEIGHTS))
        .select(
            *as_of.key("team_id"),
            "country",
            "category",
            "eligibility",
            *TEAM_COMPONENTS,
            F.least(sum_risk_points(TEAM_RISKS), F.lit(MAX_PENALTY)).alias("penalty"),
            concat_risk_names(TEAM_RISKS).alias("risks"),
        )
    )


def _summarize_rosters(memberships: DataFrame, as_of: AsOf) -> DataFrame:
    """Return each team's member count, two lowest player IDs and membership overlap flag on the as-of date."""
    key_cols = as_of.key("team_id")
    members_df = (
        as_of.covering(memberships, "joined_date", "left_date")
        .groupBy(*key_cols, "player_id")
        .agg(F.bool_or("overlaps_previous").alias("overlaps"))
    )
    member_counts_df = members_df.groupBy(*key_cols).agg(
        F.expr("count(*) AS member_count"), F.expr("any(overlaps) AS has_overlap")
    )
    player_pairs_df = (
        members_df.withColumn(
            "place",
            F.row_number().over(Window.partitionBy(*key_cols).orderBy("player_id")),
        )
        .filter("place <= 2")
        .groupBy(*key_cols)
        .agg(
            F.expr("min(player_id) AS player_one"),
            F.expr("max(if(place = 2, player_id, NULL)) AS player_two"),
        )
    )
    return member_counts_df.join(prepare_join_side(player_pairs_df, key_cols), key_cols)
