"""Rating-based baseline model for match outcomes, with its training set and evaluation metrics."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylake.functions.scoring import (
    assign_band,
    comparable_measure,
    share_where,
    elo_win_probability,
    snap_to_zero,
)
from rallylake.gold.method import ScoringConfig
from rallylake.operators.joins import left_join_all, join_dimension
from rallylake.operators.metrics import brier_score, classification_metrics, log_loss
from rallylake.operators.ordering import add_global_row_number
from rallylake.sources.scratch import create_literal_df

BASELINE_MODEL = "rating_baseline"
TRAIN, VALIDATION = SPLITS = ("train", "validation")
CALIBRATION_BANDS = {
    "00_20": 0.0,
    "20_40": 0.2,
    "40_60": 0.4,
    "60_80": 0.6,
    "80_100": 0.8,
}

# Maps each training column to the team feature it is computed from (side 1 minus side 2).
TEAM_DIFF_FEATURES = {
    "form_diff": "recent_win_rate",
    "win_rate_diff": "shrunk_win_rate",
    "schedule_diff": "schedule_strength",
    "duration_diff": "duration_days",
    "consistency_diff": "consistency",
    "reliability_diff": "reliability",
}


def rating_forecasts(played: DataFrame, method: ScoringConfig) -> DataFrame:
    """Predict side 1's win probability from the source ratings for every match with a recorded winner.

    An unrated side defaults to the initial rating.
    """
    side_one_rating, side_two_rating = (
        F.coalesce(f"{side}.team_rating", F.lit(method.ratings.initial))
        for side in ("one", "two")
    )
    predicted_winner = F.when(side_one_rating >= side_two_rating, 1).otherwise(2)
    return played.filter("winner_stated").select(
        "match_id",
        "match_date",
        F.expr("one.team_id AS team_one_id"),
        F.expr("two.team_id AS team_two_id"),
        F.expr("winner = 1 AS side_one_won"),
        elo_win_probability(side_one_rating, side_two_rating).alias("probability"),
        predicted_winner.alias("predicted_winner"),
        (predicted_winner == F.col("winner")).alias("correct"),
        F.expr("one.team_rating - two.team_rating AS rating_diff"),
        "batch_id",
    )


def split_by_time(
    forecasts: DataFrame, batches: DataFrame, method: ScoringConfig
) -> DataFrame:
    """Number the matches chronologically and split them so that validation data never precedes training data."""
    with_batch_sequence = join_dimension(
        forecasts, batches.selectExpr("id AS batch_id", "batch_sequence"), "batch_id"
    ).drop("batch_id")
    order_by = ["match_date", F.asc_nulls_last("batch_sequence"), "match_id"]
    numbered_matches, match_count = add_global_row_number(
        with_batch_sequence, order_by, "match_number"
    )
    train_size = max(1, math.floor(match_count * Fraction(str(method.train_fraction))))
    split_name = F.when(F.col("match_number") <= train_size, TRAIN).otherwise(
        VALIDATION
    )
    return numbered_matches.drop("batch_sequence").withColumn("split_name", split_name)


def baseline_predictions(split_forecasts: DataFrame) -> DataFrame:
    """Return the split forecasts without ``rating_diff``, which only feature tables need."""
    return split_forecasts.drop("rating_diff")


def training_set(forecasts: DataFrame, team_form: DataFrame) -> DataFrame:
    """Build one labelled row per match, with side 1's team features minus side 2's.

    Team features are computed at the as-of date, so they leak the results of the match itself and of later matches.
    Use this for descriptive analysis; to train a model, use
    :func:`rallylake.modeling.features.pre_match_features`.
    """
    features_struct = f"struct({', '.join(TEAM_DIFF_FEATURES.values())})"
    matches = forecasts.select(
        "match_id",
        "split_name",
        "side_one_won",
        "rating_diff",
        "team_one_id",
        "team_two_id",
    )
    for side in ("one", "two"):
        team_features = team_form.selectExpr(
            f"team_id AS team_{side}_id", f"{features_struct} AS {side}"
        )
        matches = join_dimension(matches, team_features, f"team_{side}_id")
    feature_diffs = matches.selectExpr(
        "match_id",
        "split_name",
        "side_one_won",
        "rating_diff",
        *(
            f"one.{feature} - two.{feature} AS {name}"
            for name, feature in TEAM_DIFF_FEATURES.items()
        ),
    )
    return feature_diffs.withColumns(
        {
            name: snap_to_zero(F.col(name))
            for name, dtype in feature_diffs.dtypes
            if dtype == "double"
        }
    )


def model_metrics(predictions: DataFrame) -> DataFrame:
    """Compute classification metrics for any model's predictions. Both splits get a row, even when empty."""
    splits = create_literal_df(
        predictions.sparkSession, [(name,) for name in SPLITS], "split_name string"
    )
    metrics = classification_metrics(
        predictions,
        ["split_name"],
        "probability",
        "side_one_won",
        F.col("predicted_winner") == 1,
    )
    return left_join_all(splits, "split_name", metrics).fillna(0, ["row_count"])


def calibration_bands(predictions: DataFrame) -> DataFrame:
    """Compare predicted and observed win rates for every split and probability band."""
    key_cols = ["split_name", "band"]
    grid_rows = [(split, band) for split in SPLITS for band in CALIBRATION_BANDS]
    banded_predictions = predictions.withColumn(
        "band", assign_band("probability", CALIBRATION_BANDS, min(CALIBRATION_BANDS))
    )
    band_stats = banded_predictions.groupBy(*key_cols).agg(
        F.expr("count(*) AS row_count"),
        F.expr("avg(probability) AS mean_probability"),
        share_where("side_one_won").alias("win_rate"),
    )
    grid = create_literal_df(
        predictions.sparkSession, grid_rows, "split_name string, band string"
    )
    return (
        left_join_all(grid, key_cols, band_stats)
        .fillna(0, ["row_count"])
        .selectExpr("*", "mean_probability - win_rate AS gap")
    )


def compare_rating_sources(predictions: DataFrame, rated: DataFrame) -> DataFrame:
    """Compare how well the source and computed ratings predict the same matches, per split."""
    probabilities = predictions.join(
        rated.select("match_id", "expected"), "match_id"
    ).selectExpr(
        "split_name",
        "side_one_won",
        "stack(2, 'DELIVERED', probability, 'COMPUTED', expected) AS (rating_source, chance)",
    )
    return probabilities.groupBy("split_name", "rating_source").agg(
        F.count("*").alias("row_count"),
        share_where(
            (comparable_measure("chance") >= 0.5) == F.col("side_one_won")
        ).alias("accuracy"),
        log_loss("chance", "side_one_won").alias("log_loss"),
        brier_score("chance", "side_one_won").alias("brier_score"),
    )
