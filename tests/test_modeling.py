"""Validate the outcome models against a NumPy maximum-likelihood fit and on held-out matches."""

from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rallylake.errors import ConvergenceError
from rallylake.modeling import queries
from rallylake.modeling.backtest import BACKTEST_TABLE, rolling_backtest
from rallylake.modeling.features import FEATURES, build_features_and_baseline
from rallylake.modeling.folds import fit_folds
from rallylake.modeling.learners import LOGISTIC, BOOSTED_TREES, TrainingStats
from rallylake.modeling.training import train_and_publish
from rallylake.sources.lake import Lake
from rallylake.sources.lineage import Lineage
from rallylake.sources.release import CleanRelease
from rallylake.sources.scratch import materialize
from tests.support import assert_same_rows, collect_concurrently, collect_records


@pytest.fixture(scope="module")
def lake(spark):
    return Lake(spark)


@pytest.fixture(scope="module")
def results(spark, medium_dir, lake):
    features_df, baseline_df = build_features_and_baseline(
        CleanRelease.from_folder(spark, medium_dir)
    )
    features_df = materialize(features_df, "features")
    flipped_labels_df = features_df.withColumn(
        "side_one_won", F.expr("side_one_won = (split_name = 'train')")
    ).repartition(3)

    def train(learner, df):
        return train_and_publish(
            Lake(spark), [learner], df, baseline_df, Lineage("models", "spring")
        )[0]

    return collect_concurrently(
        {
            "logistic": lambda: queries.outcome_logistic_model(
                spark, medium_dir, lake
            ).orderBy("match_id"),
            "explained": lambda: queries.prediction_explanations(
                spark, medium_dir
            ).orderBy("match_id"),
            "trees": lambda: queries.outcome_tree_challenger(spark, medium_dir, lake),
            "backtest": lambda: queries.rolling_backtest(spark, medium_dir, lake),
            "trees, validation flipped": lambda: train(
                BOOSTED_TREES, flipped_labels_df
            ),
            "only wins": lambda: train(
                LOGISTIC, features_df.where("side_one_won OR split_name <> 'train'")
            ),
            "no matches": lambda: train(BOOSTED_TREES, features_df.where("false")),
            "no months": lambda: rolling_backtest(
                features_df.where("false"), baseline_df
            ),
            "features": lambda: features_df.orderBy("match_id"),
        }
    )


@pytest.fixture
def matches(results):
    return pd.DataFrame(results["features"].result())


@pytest.fixture
def validation(results, lake):
    return {
        row["model"]: row
        for row in collect_records(
            lake.read_log("model_metrics").where("split_name = 'validation'")
        )
    }


def predict_mle_probabilities(train_pdf, scoring_pdf):
    def build_design_matrix(pdf):
        values = pdf[list(FEATURES)].fillna(train_pdf["rating_diff"].median())
        return np.column_stack([np.ones(len(pdf)), values])

    x_train = build_design_matrix(train_pdf)
    weights = np.zeros(x_train.shape[1])
    for _ in range(12):
        probabilities = 1 / (1 + np.exp(-x_train @ weights))
        hessian = x_train.T @ (x_train * (probabilities * (1 - probabilities))[:, None])
        # Use least squares because form and career win rate are identical (collinear) during the first 90 days.
        weights += np.linalg.lstsq(
            hessian, x_train.T @ (train_pdf["side_one_won"].to_numpy() - probabilities)
        )[0]
    return 1 / (1 + np.exp(-build_design_matrix(scoring_pdf) @ weights))


def test_logistic_regression_matches_maximum_likelihood_fit(results, matches):
    train_pdf = matches[matches["split_name"] == "train"]
    assert train_pdf["rating_diff"].isna().any()
    probabilities = [row["probability"] for row in results["logistic"].result()]
    assert probabilities == pytest.approx(
        predict_mle_probabilities(train_pdf, matches), abs=2e-3
    )


def test_publishes_models_with_weights_and_lineage(lake, matches):
    top_feature = (
        lake.read(f"models/{LOGISTIC.name}_weights").where("size_rank = 1").first()
    )
    assert (top_feature.feature, top_feature.direction) == (
        "rating_diff",
        "FAVORS_SIDE_ONE",
    )
    assert lake.read(f"models/{BOOSTED_TREES.name}_weights").agg(
        F.sum("weight")
    ).first()[0] == pytest.approx(1)

    cutoff = matches.query("split_name == 'train'")["match_date"].max()
    for learner in (LOGISTIC, BOOSTED_TREES):
        model_card = lake.version(f"models/{learner.name}_predictions").properties
        assert (model_card["training_cutoff"], model_card["seed"]) == (
            cutoff.isoformat(),
            42,
        )


def test_validation_metrics_are_within_tolerance_of_baseline(validation):
    baseline = validation["rating_baseline"]
    assert validation[BOOSTED_TREES.name]["row_count"] >= 1000
    assert validation[LOGISTIC.name]["log_loss"] <= baseline["log_loss"] + 0.02
    assert validation[BOOSTED_TREES.name]["log_loss"] <= baseline["log_loss"] + 0.03
    assert validation[BOOSTED_TREES.name]["roc_auc"] >= baseline["roc_auc"] - 0.03


def test_tree_predictions_are_independent_of_validation_labels_and_row_order(results):
    assert_same_rows(
        results["trees, validation flipped"].result(),
        results["trees"].result(),
        ignore=["side_one_won"],
    )


def test_single_class_training_set_yields_constant_predictions(results):
    assert {
        (row["probability"], row["predicted_winner"])
        for row in results["only wins"].result()
    } == {(1.0, 1)}


def test_backtest_scores_each_month_with_model_trained_on_prior_months(
    results, lake, matches
):
    metrics_by_month = {row["test_month"]: row for row in results["backtest"].result()}
    match_months = matches["match_date"].map(
        lambda match_date: match_date.replace(day=1)
    )
    overall_metrics = lake.read(BACKTEST_TABLE).where("test_month IS NULL").first()

    assert (
        set(metrics_by_month)
        == {month for month in set(match_months) if (match_months < month).sum() >= 200}
        != set()
    )
    assert overall_metrics["test_rows"] == sum(
        row["test_rows"] for row in metrics_by_month.values()
    )
    for month, row in metrics_by_month.items():
        train_pdf = matches[match_months < month]
        test_pdf = matches[match_months == month]
        probabilities = predict_mle_probabilities(train_pdf, test_pdf)
        labels = test_pdf["side_one_won"].to_numpy()
        assert (row["train_rows"], row["test_rows"]) == (len(train_pdf), len(test_pdf))
        assert row["model_log_loss"] == pytest.approx(
            -np.log(np.where(labels, probabilities, 1 - probabilities)).mean(), abs=1e-3
        )
        assert row["model_brier_score"] == pytest.approx(
            ((probabilities - labels) ** 2).mean(), abs=1e-3
        )


def test_empty_input_yields_no_predictions(results):
    assert results["no matches"].result() == results["no months"].result() == []


def test_feature_contributions_sum_to_predicted_log_odds(results):
    explanations_pdf = pd.DataFrame(results["explained"].result())
    effects_pdf = explanations_pdf.filter(like="_effect").set_axis(FEATURES, axis=1)
    probabilities = 1 / (
        1 + np.exp(-explanations_pdf["base_log_odds"] - effects_pdf.sum(axis=1))
    )
    assert probabilities.to_numpy() == pytest.approx(
        explanations_pdf["model_probability"].to_numpy(), abs=1e-9
    )
    assert effects_pdf[
        explanations_pdf["split_name"] == "train"
    ].mean().to_numpy() == pytest.approx(0, abs=1e-9)
    for (_, effects), positive, negative in zip(
        effects_pdf[:200].iterrows(),
        explanations_pdf.positive_factors,
        explanations_pdf.negative_factors,
    ):
        assert positive == ",".join(effects[effects > 0].nlargest(3).index)
        assert negative == ",".join(effects[effects < 0].nsmallest(3).index)


def test_fit_raises_convergence_error_at_iteration_limit(spark):
    feature_exprs = (
        f"double(id % {3 + index}) AS {name}" for index, name in enumerate(FEATURES)
    )
    matches_df = spark.range(300).selectExpr(
        "DATE '2024-01-01' AS match_date", "id % 6 < 2 AS side_one_won", *feature_exprs
    )
    with pytest.raises(ConvergenceError):
        fit_folds(matches_df, {date(2024, 2, 1): 0.0}, max_scans=1)
    with pytest.raises(ConvergenceError):
        replace(LOGISTIC, settings={"maxIter": 1}).fit(
            matches_df, TrainingStats(300, 100, 0.0)
        )
