"""Test that feature coverage is computed without unpivoting the input to one row per value."""

from rallylake.gold.registry import FEATURES, compute_feature_coverage
from tests.support import get_executed_plan


def test_coverage_aggregates_before_unpivoting(spark):
    product = "partnership_continuity"
    features_df = spark.range(10).selectExpr(
        *(f"nullif(id, 0) AS {feature.name}" for feature in FEATURES[product])
    )
    coverage_df = compute_feature_coverage({product: features_df})
    assert "Expand" not in get_executed_plan(coverage_df)
    metrics = coverage_df.select(
        "row_count", "coverage_pct", "min_value", "mean_value", "max_value"
    ).collect()
    assert list(map(tuple, metrics)) == [(10, 90, 1, 5, 9)] * len(FEATURES[product])
    assert (
        compute_feature_coverage(
            {product: features_df.filter("matches_together > 9")}
        ).count()
        == 0
    )
