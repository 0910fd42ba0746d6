"""Modeling jobs that run on the cleaned records of a source directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rallylake.modeling.backtest import publish_backtest
from rallylake.modeling.explanations import publish_explanations
from rallylake.modeling.features import build_features_and_baseline
from rallylake.modeling.learners import LOGISTIC, BOOSTED_TREES, Learner
from rallylake.modeling.training import train_and_publish
from rallylake.sources.lake import Lake
from rallylake.sources.lineage import Lineage
from rallylake.sources.release import CleanRelease
from rallylake.sources.scratch import materialize, scratch_scope


def pre_match_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return five side 1 minus side 2 features per completed match, using only data from before the match date."""
    features_df, _ = build_features_and_baseline(
        CleanRelease.from_folder(spark, source_dir)
    )
    return features_df


def outcome_logistic_model(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Train a logistic regression on the chronological training split and score every match."""
    return _train(lake or Lake(spark), source_dir, LOGISTIC)


def prediction_explanations(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Decompose each logistic regression prediction into feature contributions for and against side 1."""
    lake = lake or Lake(spark)
    lineage = Lineage("prediction_explanations", lake.release)
    with scratch_scope(spark):
        features_df, baseline_df = build_features_and_baseline(
            CleanRelease.from_folder(spark, source_dir)
        )
        materialized_df = materialize(features_df, "features")
        train_and_publish(lake, [LOGISTIC], materialized_df, baseline_df, lineage)
        return publish_explanations(lake, materialized_df, baseline_df, lineage)


def outcome_tree_challenger(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Train gradient-boosted trees on the chronological training split and score every match."""
    return _train(lake or Lake(spark), source_dir, BOOSTED_TREES)


def rolling_backtest(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Return the logistic model's monthly expanding-window metrics. The published table also has an overall row."""
    lake = lake or Lake(spark)
    with scratch_scope(spark):
        inputs = build_features_and_baseline(
            CleanRelease.from_folder(spark, source_dir)
        )
        return publish_backtest(
            lake, *inputs, Lineage("backtest", lake.release)
        ).filter("test_month IS NOT NULL")


def _train(lake: Lake, source_dir: str, learner: Learner) -> DataFrame:
    with scratch_scope(lake.spark):
        features_df, baseline_df = build_features_and_baseline(
            CleanRelease.from_folder(lake.spark, source_dir)
        )
        materialized_df = materialize(features_df, "features")
        return train_and_publish(
            lake,
            [learner],
            materialized_df,
            baseline_df,
            Lineage(learner.name, lake.release),
        )[0]
