"""Compare each analytical product with its reference SQL query."""

import statistics

import pytest

from rallylake import plain_sql
from rallylake.errors import PublishError
from rallylake.gold import queries
from rallylake.gold.analytics import Analytics
from rallylake.modeling.queries import pre_match_features
from tests.support import assert_same_rows, collect_records, run_reference_sql

# Product name -> (reference query for the remaining columns, free-text column).
FREE_TEXT_PRODUCTS = {
    "player_data_confidence": ("player_confidence_scores", "limitations"),
    "team_data_confidence": ("team_confidence_scores", "limitations"),
    "recommendation_explanations": ("explanation_facts", "explanation"),
}
REFERENCE_QUERIES = {
    **{name: getattr(queries, name) for name in FREE_TEXT_PRODUCTS},
    **{
        name: getattr(queries, name)
        for name in sorted(plain_sql.find_statement_files())
        if hasattr(queries, name)
    },
    "pre_match_features": pre_match_features,
}


@pytest.fixture(scope="module", params=["small_dir", "messy_dir", "blank_dir"])
def source_dir(request):
    return request.getfixturevalue(request.param)


def test_publishes_single_product_with_lineage(spark, small_dir, lake):
    published_df = queries.player_form_features(spark, small_dir, lake)
    assert_same_rows(
        collect_records(published_df),
        run_reference_sql(small_dir, "player_form_features"),
    )

    (as_of_row,) = run_reference_sql(small_dir, "as_of_day")
    expected_lineage = {
        "release": "spring",
        "as_of_date": as_of_row["as_of_date"].isoformat(),
        "method_version": "1.0",
    }
    assert (
        expected_lineage.items()
        <= lake.version("gold/player_form_features").properties.items()
    )


def test_single_product_with_duplicate_keys_is_not_published(
    spark, small_dir, lake, monkeypatch
):
    original_build = Analytics.match_sides.build
    monkeypatch.setattr(
        Analytics.match_sides,
        "build",
        lambda played: original_build(played.union(played)),
    )
    with pytest.raises(PublishError, match="repeated keys"):
        queries.match_sides(spark, small_dir, lake)
    assert lake.version("gold/match_sides") is None
