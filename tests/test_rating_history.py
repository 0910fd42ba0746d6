"""Test the shuffle cost of aggregating rated matches into daily rating history per player."""

from rallylake.gold.ratings import rating_history
from tests.support import assert_same_rows, collect_records, measure_shuffle_writes


def test_events_are_shuffled_once_unless_career_exceeds_threshold(spark):
    rated_df = spark.range(1000).selectExpr(
        "id AS match_id",
        "DATE '2024-01-01' + int(id DIV 15) AS match_date",
        "int(id % 3 DIV 2 + 1) AS winner",
        "sequence(id % 10 * 4, id % 10 * 4 + 3) AS players",
        "array_repeat(1500D + id % 7, 4) AS post_ratings",
        "array_repeat(id DIV 10 + 1, 4) AS match_counts",
    )
    default_history, shuffled_rows, _ = measure_shuffle_writes(
        spark, lambda: collect_records(rating_history(rated_df))
    )
    assert shuffled_rows < 1.1 * 4000

    long_career_history, shuffled_rows, _ = measure_shuffle_writes(
        spark, lambda: collect_records(rating_history(rated_df, long_career=99))
    )
    assert shuffled_rows >= 2 * len(long_career_history)
    assert_same_rows(default_history, long_career_history)
