"""Per-feature explanations of the logistic regression model's match predictions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallylake.modeling.features import FEATURES
from rallylake.modeling.learners import LOGISTIC
from rallylake.sources.lake import Lake
from rallylake.sources.lineage import Lineage

EXPLANATIONS_TABLE = f"models/{LOGISTIC.name}_explanations"
NUM_TOP_FACTORS = 3

_EFFECT_COLUMNS = {
    feature: feature.removesuffix("diff") + "effect" for feature in FEATURES
}


def publish_explanations(
    lake: Lake, features_df: DataFrame, baseline_df: DataFrame, lineage: Lineage
) -> DataFrame:
    """Publish explanations for this run's logistic regression predictions, using the same model card.

    A feature's effect is its coefficient times its deviation from the training mean. The effects and ``base_log_odds``
    (the log odds at the feature means) sum to the log odds of the prediction.
    """
    predictions_version = lake.version(
        f"models/{LOGISTIC.name}_predictions", lineage.run_id
    )
    model_card = predictions_version.properties
    terms = list(
        zip(
            FEATURES,
            model_card["weights"],
            (mean or 0.0 for mean in model_card["feature_means"]),
        )
    )
    base_log_odds = (
        None
        if model_card["intercept"] is None
        else model_card["intercept"] + sum(weight * mean for _, weight, mean in terms)
    )
    explanations_df = (
        features_df.fillna(model_card["rating_fill"], ["rating_diff"])
        .join(
            baseline_df.selectExpr("match_id", "probability AS baseline_probability"),
            "match_id",
        )
        .join(
            lake.scan(predictions_version).selectExpr(
                "match_id", "probability AS model_probability"
            ),
            "match_id",
        )
        .select(
            "match_id",
            "split_name",
            "baseline_probability",
            "model_probability",
            F.lit(base_log_odds).cast("double").alias("base_log_odds"),
            *(
                (weight * (F.col(feature) - mean) + 0.0).alias(_EFFECT_COLUMNS[feature])
                for feature, weight, mean in terms
            ),
        )
        .withColumns(
            {"positive_factors": _top_factors(1), "negative_factors": _top_factors(-1)}
        )
    )
    lake.replace_keyed(
        EXPLANATIONS_TABLE,
        explanations_df,
        ["match_id"],
        "What speaks for and against side 1",
        **model_card,
    )
    return lake.read(EXPLANATIONS_TABLE, lineage.run_id)


def _top_factors(sign: int) -> Column:
    """Return a comma-separated list of the features with the largest effects of the given sign."""
    entries = (
        F.struct(
            (F.col(effect_column) * -sign).alias("order"), F.lit(feature).alias("name")
        )
        for feature, effect_column in _EFFECT_COLUMNS.items()
    )
    sorted_entries = F.sort_array(
        F.filter(F.array(*entries), lambda entry: entry["order"] < 0)
    )
    return F.array_join(F.slice(sorted_entries["name"], 1, NUM_TOP_FACTORS), ",")
