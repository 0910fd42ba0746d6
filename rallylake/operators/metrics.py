"""Evaluation metrics for probabilistic binary classifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallylake.functions.scoring import ColumnOrName, clamp, column, share_where
from rallylake.operators.ordering import SumBefore, with_window_measures

_PROBABILITY_EPSILON = 1e-15
_TIE_DECIMALS = 10


def log_loss(probability: ColumnOrName, outcome: ColumnOrName) -> Column:
    """Return an aggregate expression for the mean negative log-likelihood of the observed outcomes."""
    clamped_probability = _clamp_probability(probability)
    return F.avg(
        -F.log(
            F.when(column(outcome), clamped_probability).otherwise(
                1.0 - clamped_probability
            )
        )
    )


def brier_score(probability: ColumnOrName, outcome: ColumnOrName) -> Column:
    """Return an aggregate expression for the mean squared error between probability and outcome."""
    return F.avg(
        F.pow(_clamp_probability(probability) - column(outcome).cast("double"), 2.0)
    )


def roc_auc(
    df: DataFrame, group_columns: Sequence[str], probability: str, outcome: str
) -> DataFrame:
    """Compute exact ``roc_auc`` per group: the probability that a positive outranks a negative, ties counting half.

    Avoids a pairwise join by weighting the positives at each distinct probability by the cumulative negatives below it.
    """
    class_counts_df = df.groupBy(
        *group_columns,
        F.round(_clamp_probability(probability), _TIE_DECIMALS).alias("level"),
    ).agg(
        F.count_if(outcome).alias("positives"),
        F.count_if(~F.col(outcome)).alias("negatives"),
    )
    cumulative_df = with_window_measures(
        class_counts_df, group_columns, ["level"], beaten=SumBefore("negatives")
    )
    u_statistic = F.expr("sum(positives * (beaten + negatives / 2D))")
    pair_count = F.expr("double(sum(positives)) * sum(negatives)")
    return cumulative_df.groupBy(*group_columns).agg(
        F.try_divide(u_statistic, pair_count).alias("roc_auc")
    )


def classification_metrics(
    df: DataFrame,
    group_columns: Sequence[str],
    probability: str,
    outcome: str,
    predicted: Column,
) -> DataFrame:
    """Compute row count, accuracy, precision, recall, F1, log loss, Brier score and ROC AUC per group."""
    actual = F.col(outcome)
    true_positives = F.count_if(predicted & actual)
    predicted_positives = F.count_if(predicted)
    actual_positives = F.count_if(actual)
    metrics_df = df.groupBy(*group_columns).agg(
        F.count("*").alias("row_count"),
        share_where(predicted == actual).alias("accuracy"),
        F.zeroifnull(F.try_divide(true_positives, predicted_positives)).alias(
            "precision_score"
        ),
        F.zeroifnull(F.try_divide(true_positives, actual_positives)).alias(
            "recall_score"
        ),
        F.zeroifnull(
            F.try_divide(2 * true_positives, predicted_positives + actual_positives)
        ).alias("f1_score"),
        log_loss(probability, outcome).alias("log_loss"),
        brier_score(probability, outcome).alias("brier_score"),
    )
    return metrics_df.join(
        roc_auc(df, group_columns, probability, outcome), list(group_columns)
    )


def _clamp_probability(probability: ColumnOrName) -> Column:
    return clamp(probability, _PROBABILITY_EPSILON, 1.0 - _PROBABILITY_EPSILON)
