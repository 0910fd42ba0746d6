"""Rolling backtest: for each month, train on all earlier matches and evaluate on that month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylake.modeling.features import FEATURES
from rallylake.modeling.folds import fit_folds
from rallylake.modeling.learners import TrainingStats
from rallylake.operators.metrics import brier_score, log_loss
from rallylake.operators.percentiles import medians_before_cutoffs
from rallylake.sources.lake import Lake
from rallylake.sources.lineage import Lineage
from rallylake.sources.scratch import materialize, scratch_scope, create_literal_df

BACKTEST_TABLE = "models/backtest"
MIN_TRAINING_MATCHES = 200


def publish_backtest(
    lake: Lake, features: DataFrame, forecasts: DataFrame, lineage: Lineage
) -> DataFrame:
    with scratch_scope(lake.spark):
        metrics = rolling_backtest(features, forecasts)
        return lake.replace(
            BACKTEST_TABLE,
            metrics,
            "Metrics per test month; null is overall",
            **lineage.properties(),
        )


def rolling_backtest(features: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Compute the logistic model's log loss and Brier score, and the baseline log loss, per ``test_month``.

    A month is tested only if enough earlier matches exist and include both outcomes. The row with a null month holds
    the overall metrics.
    """
    baseline = forecasts.selectExpr(
        "match_id", "probability AS baseline", "trunc(match_date, 'month') AS month"
    )
    matches = materialize(features.join(baseline, "match_id"), "backtest")
    folds = _training_stats_by_month(matches)
    weights = fit_folds(
        matches, {month: stats.rating_fill for month, stats in folds.items()}
    )
    models = create_literal_df(
        features.sparkSession,
        (
            (month, stats.rows, stats.rating_fill, weights[month])
            for month, stats in folds.items()
        ),
        "month date, train_rows bigint, rating_fill double, weights array<double>",
    )

    # Join the coefficients on month so that all months are scored in a single scan.
    margin = " + ".join(
        f"weights[{index}] * {term}" for index, term in enumerate(("1", *FEATURES))
    )
    scored = (
        matches.join(models, "month")
        .withColumn("rating_diff", F.coalesce("rating_diff", "rating_fill"))
        .withColumn("probability", F.expr(f"1 / (1 + exp(-({margin})))"))
    )
    return (
        scored.rollup("month")
        .agg(
            F.max("train_rows").alias("train_rows"),
            F.count("*").alias("test_rows"),
            log_loss("baseline", "side_one_won").alias("baseline_log_loss"),
            log_loss("probability", "side_one_won").alias("model_log_loss"),
            brier_score("probability", "side_one_won").alias("model_brier_score"),
        )
        .withColumnRenamed("month", "test_month")
    )


def _training_stats_by_month(matches: DataFrame) -> dict[date, TrainingStats]:
    """Return training statistics for each eligible test month, computed from all earlier matches."""
    train_counts, total_rows, total_wins = {}, 0, 0
    for month, rows, wins in sorted(
        matches.groupBy("month").agg(F.count("*"), F.count_if("side_one_won")).collect()
    ):
        if total_rows >= MIN_TRAINING_MATCHES and 0 < total_wins < total_rows:
            train_counts[month] = total_rows, total_wins
        total_rows = total_rows + rows
        total_wins = total_wins + wins
    medians = medians_before_cutoffs(
        matches, "month", "rating_diff", list(train_counts)
    )
    return {
        month: TrainingStats(*counts, medians.get(month, 0.0))
        for month, counts in train_counts.items()
    }
