"""Train outcome models and publish their predictions, weights, metrics and metadata."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylake.concurrency import run_concurrently, map_concurrently
from rallylake.gold.method import METHOD_VERSION
from rallylake.gold.predictions import BASELINE_MODEL, TRAIN, model_metrics
from rallylake.gold.products import log_model_metrics
from rallylake.modeling import learners
from rallylake.modeling.features import FEATURES
from rallylake.modeling.learners import Learner, TrainingStats
from rallylake.sources.lake import Lake
from rallylake.sources.lineage import Lineage
from rallylake.sources.scratch import scratch_scope, create_literal_df

_PREDICTION_COLUMNS = (
    "match_id",
    "split_name",
    "side_one_won",
    "probability",
    "predicted_winner",
)
_WEIGHTS_SCHEMA = (
    "feature string, weight double, size double, direction string, size_rank int"
)


def train_and_publish(
    lake: Lake,
    models: Sequence[Learner],
    features_df: DataFrame,
    baseline_df: DataFrame,
    lineage: Lineage,
) -> list[DataFrame]:
    """Fit each model on the training split, score every match, and return the published predictions.

    ``models/<name>_predictions`` and ``models/<name>_weights`` store the model's version, settings, features, training
    cutoff and seed as table properties. Model and baseline metrics are logged to ``model_metrics``.
    ``features_df`` is scanned many times, so materialize it first.
    """

    def log_metrics(model_name: str, predictions_df: DataFrame) -> DataFrame:
        log_model_metrics(
            lake, model_name, model_metrics(predictions_df), lineage.run_id
        )
        return predictions_df

    def train(learner: Learner) -> DataFrame:
        return log_metrics(learner.name, _train(lake, learner, features_df, lineage))

    with scratch_scope(lake.spark):
        published_dfs, _ = run_concurrently(
            lake.spark,
            lambda: map_concurrently(lake.spark, train, models),
            lambda: log_metrics(BASELINE_MODEL, baseline_df),
        )
    return published_dfs


def _train(
    lake: Lake, learner: Learner, matches_df: DataFrame, lineage: Lineage
) -> DataFrame:
    training_df = matches_df.filter(F.col("split_name") == TRAIN)
    stats_by_split = learners.compute_training_stats(
        learners.count_ratings(training_df, "split_name"), "split_name"
    )
    stats = stats_by_split.get(TRAIN, TrainingStats(rows=0, wins=0, rating_fill=0.0))
    summary_df = training_df.fillna(stats.rating_fill, ["rating_diff"]).agg(
        F.max("match_date"),
        F.array(*map(F.avg, FEATURES)),
        F.array(*map(F.std, FEATURES)),
    )
    model, (cutoff, means, stddevs) = run_concurrently(
        lake.spark, lambda: learner.fit(training_df, stats), summary_df.first
    )

    model_card = {
        **lineage.properties(),
        "model_version": METHOD_VERSION,
        "settings": dict(learner.settings),
        "features": FEATURES,
        "rating_fill": stats.rating_fill,
        "feature_means": means,
        "weights": list(model.weights),
        "intercept": model.intercept,
        "training_rows": stats.rows,
        "training_cutoff": cutoff and cutoff.isoformat(),
        "seed": learners.SEED,
    }
    scored_df = model.score(matches_df).select(*_PREDICTION_COLUMNS)
    effects = (
        _coefficient_rows(model.weights, stddevs)
        if learner.linear
        else _importance_rows(model.weights)
    )
    ranked_effects = [
        (*effect, rank)
        for rank, effect in enumerate(sorted(effects, key=lambda row: -row[2]), start=1)
    ]
    weights_df = create_literal_df(lake.spark, ranked_effects, _WEIGHTS_SCHEMA)
    published_df, _ = run_concurrently(
        lake.spark,
        lambda: lake.replace(
            f"models/{learner.name}_predictions",
            scored_df,
            "Side 1's chance per match",
            **model_card,
        ),
        lambda: lake.replace(
            f"models/{learner.name}_weights",
            weights_df,
            "What the model relies on",
            **model_card,
        ),
    )
    return published_df


def _coefficient_rows(
    weights: Sequence[float], stddevs: Sequence[float | None]
) -> list[tuple]:
    """Build the weights table rows, where ``size`` is the absolute effect per standard deviation of the feature."""
    directions = {1: "FAVORS_SIDE_ONE", -1: "FAVORS_SIDE_TWO", 0: "NONE"}
    return [
        (
            feature,
            weight,
            abs(weight) * (stddev or 0.0),
            directions[(weight > 0) - (weight < 0)],
        )
        for feature, weight, stddev in zip(FEATURES, weights, stddevs)
    ]


def _importance_rows(weights: Sequence[float]) -> list[tuple]:
    return [
        (feature, weight, weight, None) for feature, weight in zip(FEATURES, weights)
    ]
