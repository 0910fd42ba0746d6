"""The two outcome models: an explainable logistic regression and a boosted-tree challenger."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylake.errors import ConvergenceError
from rallylake.modeling.features import FEATURES
from rallylake.operators.percentiles import weighted_medians

SEED = 42
_ROWS_PER_TASK = 100_000


@dataclass(frozen=True)
class TrainingStats:
    """Training set statistics computed before fitting. ``rating_fill`` is used to impute a null ``rating_diff``."""

    rows: int
    wins: int
    rating_fill: float


@dataclass(frozen=True)
class OutcomeModel:
    """A trained match outcome model. ``weights`` holds each feature's coefficient or importance.

    ``fitted`` is ``None`` if the training set had only one class, which is then predicted for every match.
    """

    facts: TrainingStats
    fitted: Model | None
    weights: Sequence[float]
    intercept: float | None = None

    def score(self, matches_df: DataFrame) -> DataFrame:
        """Add side 1's win ``probability`` and the ``predicted_winner``."""
        if self.fitted is None:
            scored_df = matches_df.withColumn(
                "probability", F.lit(float(self.facts.wins > 0))
            )
        else:
            predictions_df = self.fitted.transform(
                _with_feature_vector(matches_df, self.facts.rating_fill)
            )
            scored_df = predictions_df.select(
                *matches_df.columns,
                vector_to_array(F.col("probability"))[1].alias("probability"),
            )
        return scored_df.selectExpr(
            "*", "if(probability >= 0.5, 1, 2) AS predicted_winner"
        )


@dataclass(frozen=True)
class Learner:
    name: str
    estimator: type
    settings: Mapping[str, object]

    @property
    def linear(self) -> bool:
        return self.estimator is LogisticRegression

    def fit(self, training_df: DataFrame, stats: TrainingStats) -> OutcomeModel:
        """Fit the model, including any standardization, on ``training_df`` only."""
        if stats.wins in (0, stats.rows):
            return OutcomeModel(stats, None, [0.0] * len(FEATURES))
        if not self.linear:
            # Tree split points come from a seeded sample, so reproducibility requires fixed partitioning and row order.
            num_partitions = math.ceil(stats.rows / _ROWS_PER_TASK)
            training_df = training_df.repartition(
                num_partitions, "match_id"
            ).sortWithinPartitions("match_id")
        labelled_df = _with_feature_vector(training_df, stats.rating_fill).selectExpr(
            "features", "double(side_one_won) AS label"
        )
        model = self.estimator(**self.settings).fit(labelled_df)
        if self.linear:
            if model.summary.totalIterations >= model.getMaxIter():
                raise ConvergenceError(
                    f"{self.name} did not converge in {model.getMaxIter()} iterations"
                )
            return OutcomeModel(
                stats, model, model.coefficients.toArray().tolist(), model.intercept
            )
        return OutcomeModel(stats, model, model.featureImportances.toArray().tolist())


LOGISTIC = Learner(
    "logistic_regression",
    LogisticRegression,
    {"regParam": 0.0, "maxIter": 1000, "tol": 1e-7},
)
BOOSTED_TREES = Learner(
    "boosted_trees",
    GBTClassifier,
    {
        "maxIter": 10,
        "maxDepth": 3,
        "stepSize": 0.15,
        "minInstancesPerNode": 50,
        "seed": SEED,
    },
)


def compute_training_stats(
    rating_counts_df: DataFrame, fold_column: str
) -> dict[object, TrainingStats]:
    """Compute each fold's training statistics from its ``matches`` and ``wins`` per distinct ``rating_diff``."""
    totals_df = rating_counts_df.groupBy(fold_column).agg(
        F.sum("matches").alias("matches"), F.sum("wins").alias("wins")
    )
    medians_df = weighted_medians(
        rating_counts_df.dropna(subset=["rating_diff"]),
        [fold_column],
        "rating_diff",
        "matches",
    )
    rows = totals_df.join(medians_df, fold_column, "left").collect()
    return {
        row[fold_column]: TrainingStats(row.matches, row.wins, row.median or 0.0)
        for row in rows
    }


def count_ratings(matches_df: DataFrame, fold_column: str) -> DataFrame:
    return matches_df.groupBy(fold_column, "rating_diff").agg(
        F.count("*").alias("matches"), F.count_if("side_one_won").alias("wins")
    )


def _with_feature_vector(matches_df: DataFrame, rating_fill: float) -> DataFrame:
    feature_columns = (
        F.coalesce(name, F.lit(rating_fill)) if name == "rating_diff" else name
        for name in FEATURES
    )
    return matches_df.withColumn("features", array_to_vector(F.array(*feature_columns)))
