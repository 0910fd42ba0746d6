"""Percentiles, scorecards and national rankings for selectable players."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylake.functions.scoring import (
    weighted_mean,
    comparable_measure,
    round_score,
    discount_by_confidence,
    sort_names_by_score,
    score_gap,
)
from rallylake.gold.as_of import CAREER_WINDOW, AsOf, combine_career_and_recent_features
from rallylake.gold.method import PERFORMANCE_WEIGHTS, ScoringConfig
from rallylake.gold.risks import PLAYER_RISKS, MAX_PLAYER_RISKS, concat_risk_names
from rallylake.operators.joins import left_join_all
from rallylake.operators.ordering import (
    DenseRank,
    Next,
    RowNumber,
    with_window_measures,
)
from rallylake.operators.percentiles import distinct_percentiles

MIN_DEVELOPMENT_CANDIDATE_POTENTIAL = 75
TOP_PLAYER_COUNT = 25

_PERCENTILE_COMPONENTS = ("rating_strength", "consistency", "development")


def filter_selectable_players(players: DataFrame) -> DataFrame:
    """Return active players with a non-null country."""
    return players.filter("player_status = 'ACTIVE' AND country IS NOT NULL")


def match_measures(
    form: DataFrame, consistency: DataFrame, reliability: DataFrame, as_of: AsOf
) -> DataFrame:
    """Return the six player measures derived only from match results. ``headroom`` is the rating uncertainty."""
    key_cols = as_of.key("player_id")
    form_measures = combine_career_and_recent_features(form, key_cols).select(
        *key_cols,
        F.expr("above_expectation AS expectation"),
        F.expr("schedule_strength AS schedule"),
        F.expr("coalesce(recent_win_rate, weighted_win_rate) AS form"),
        weighted_mean({"game_win_rate": 0.6, "avg_point_share": 0.4}).alias("games"),
    )
    career_consistency = consistency.filter(
        F.col("evidence_window") == CAREER_WINDOW
    ).select(*key_cols, "consistency")
    return left_join_all(
        reliability.selectExpr(*key_cols, "uncertainty AS headroom"),
        key_cols,
        career_consistency,
        form_measures,
    )


def percentiles(
    players: DataFrame,
    standings: DataFrame,
    development: DataFrame,
    measures: DataFrame,
    as_of: AsOf,
) -> DataFrame:
    """Convert each selectable player's rating, momentum and match measures to percentiles within their country."""
    key_cols = as_of.key("player_id")
    player_measures = left_join_all(
        as_of.each(filter_selectable_players(players)).select(*key_cols, "country"),
        key_cols,
        standings.select(*key_cols, "rating"),
        development.select(*key_cols, "momentum"),
        measures,
    )
    measure_cols = [
        name for name in player_measures.columns if name not in (*key_cols, "country")
    ]
    percentiles_df = distinct_percentiles(
        player_measures, as_of.key("country"), "player_id", measure_cols
    )
    return percentiles_df.selectExpr(
        *key_cols, "country", *(f"{name} AS {name}_pct" for name in measure_cols)
    )


def scores(
    placed: DataFrame, confidence: DataFrame, as_of: AsOf, method: ScoringConfig
) -> DataFrame:
    """Compute each player's confidence-discounted current score and their development potential."""
    key_cols = as_of.key("player_id")
    components = left_join_all(
        placed, key_cols, confidence.selectExpr(*key_cols, "score AS confidence")
    ).withColumns(
        {
            "performance": weighted_mean(PERFORMANCE_WEIGHTS),
            "rating_strength": F.col("rating_pct"),
            "consistency": F.col("consistency_pct"),
            "development": F.col("momentum_pct"),
        }
    )
    weighted_scores = components.withColumns(
        {
            "raw_score": weighted_mean(method.player_weights),
            "potential": weighted_mean(method.potential_weights),
        }
    )
    ranked_components = sort_names_by_score(
        list(method.player_weights), descending=True
    )
    return weighted_scores.select(
        *key_cols,
        "country",
        "confidence",
        "performance",
        "raw_score",
        discount_by_confidence("raw_score", "confidence").alias("current_score"),
        "potential",
        (round_score("potential") >= MIN_DEVELOPMENT_CANDIDATE_POTENTIAL).alias(
            "development_candidate"
        ),
        F.array_join(F.slice(ranked_components, 1, 3), ",").alias("strengths"),
        *_PERCENTILE_COMPONENTS,
    )


def with_risks(
    scored: DataFrame, development: DataFrame, trends: DataFrame, as_of: AsOf
) -> DataFrame:
    """Add a ``risks`` column listing all of each player's risks, and drop the percentile components."""
    key_cols = as_of.key("player_id")
    risk_inputs = left_join_all(
        scored,
        key_cols,
        development.select(*key_cols, "rating_slope"),
        trends.select(*key_cols, "recent_count"),
    )
    return risk_inputs.select(
        *scored.drop(*_PERCENTILE_COMPONENTS).columns,
        concat_risk_names(PLAYER_RISKS).alias("risks"),
    )


def scorecards(with_all_risks: DataFrame) -> DataFrame:
    return with_all_risks.withColumn(
        "top_risks", F.substring_index("risks", ",", MAX_PLAYER_RISKS)
    ).drop("risks")


def national_rankings(
    cards: DataFrame, players: DataFrame, standings: DataFrame, as_of: AsOf
) -> DataFrame:
    """Rank scored players within their country, overall and by gender, on current score and on potential."""
    key_cols = as_of.key("player_id")
    enriched_cards = left_join_all(
        cards,
        key_cols,
        as_of.each(players).select(*key_cols, "gender"),
        standings.select(*key_cols, "rating", "match_count"),
    )
    unpivoted_scores = enriched_cards.selectExpr(
        *key_cols,
        "country",
        "rating",
        "match_count",
        """stack(4,
            'OVERALL_CURRENT', current_score,
            'OVERALL_DEVELOPMENT', potential,
            'GENDER_CURRENT_' || gender, current_score,
            'GENDER_DEVELOPMENT_' || gender, potential
        ) AS (ranking_group, score)""",
    ).filter("ranking_group IS NOT NULL")
    return rank_players(unpivoted_scores, as_of.key("country", "ranking_group")).select(
        "ranking_group",
        *key_cols,
        "country",
        "score",
        "player_rank",
        "score_rank",
        score_gap("score", "next_score").alias("gap_to_next"),
        (F.col("player_rank") <= TOP_PLAYER_COUNT).alias(f"top_{TOP_PLAYER_COUNT}"),
    )


def rank_players(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Add ``player_rank``, the dense ``score_rank`` and ``next_score``. Break ties by rating, match count, then ID."""
    order_by = [
        F.desc("level"),
        comparable_measure("rating").desc(),
        F.desc("match_count"),
        "player_id",
    ]
    return with_window_measures(
        df.withColumn("level", round_score("score")),
        partition_cols,
        order_by,
        player_rank=RowNumber(),
        score_rank=DenseRank("level"),
        next_score=Next("score"),
    )
