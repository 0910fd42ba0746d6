"""Test that only potentially invalid rows are shuffled for validation. All test data is synthetic."""

import pytest

from rallylake.operators.id_sets import build_id_set
from rallylake.operators.sieve import BITMAP_WORDS, split_by_candidate_ids
from rallylake.silver.conform import conform
from rallylake.silver.entities import MATCH_GAMES
from rallylake.sources.release import CleanRelease, RawRelease
from tests.support import settings, measure_shuffle_writes


@pytest.mark.parametrize("words", [1, BITMAP_WORDS])
def test_bitmap_filter_has_no_false_negatives_or_row_loss_even_when_saturated(
    spark, words
):
    df = spark.range(-300, 300).selectExpr("nullif(id, 5) AS id")
    splits = split_by_candidate_ids(
        df, {"id": build_id_set(df.filter("id % 50 = 0"), "id")}, words=words
    )
    candidate_ids, remaining_ids = (
        [row.id for row in split_df.collect()] for split_df in splits
    )
    assert set(candidate_ids) >= set(range(-300, 300, 50)) and None in remaining_ids
    assert (
        len(candidate_ids + remaining_ids)
        == len({*candidate_ids, *remaining_ids})
        == 600
    )
    assert (len(candidate_ids) == 12) == (words == BITMAP_WORDS)


def test_conform_shuffles_only_keys_for_valid_rows(spark):
    games_df = spark.range(20_010).selectExpr(
        "id % 20000 AS id",
        "id % 20000 DIV 2 AS match_id",
        "1 AS game_number",
        "11 AS team_one_score",
        "4 AS team_two_score",
        "1 AS winning_team_number",
    )
    raw_release = RawRelease(spark, lambda _: games_df)
    parent_release = CleanRelease(spark, lambda _: spark.range(9_997))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        conformed, shuffled_rows, _ = measure_shuffle_writes(
            spark, lambda: conform(MATCH_GAMES, raw_release, parent_release)
        )
    assert shuffled_rows < 22_000, "only the keys are shuffled, once"
    assert tuple(conformed.accepted.selectExpr("count(*)", "sum(copies)").first()) == (
        19_994,
        20_004,
    )
    assert sorted(row.id for row in conformed.rejected.collect()) == list(
        range(19_994, 20_000)
    )
