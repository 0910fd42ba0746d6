"""Test that duplicate and unknown IDs are detected without shuffling one row per ID."""

from rallylake.operators.id_sets import flag_members, find_candidate_duplicate_ids
from rallylake.silver.cross_checks import run_roster_checks
from rallylake.sources.release import CleanRelease
from rallylake.sources.scratch import create_literal_df
from tests.support import collect_records, settings, measure_shuffle_writes


def test_flags_all_duplicates_with_false_positives_limited_to_nearby_ids(spark):
    id_counts = {
        -(2**63): 2,
        -1: 3,
        -2: 1,
        0: 2,
        1: 1,
        63: 5,
        64: 1,
        100: 4,
        200: 1,
        2**63 - 1: 7,
        None: 2,
    }
    ids_df = create_literal_df(
        spark,
        [(key,) for key, count in id_counts.items() for _ in range(count)],
        "id long",
    ).repartition(3)
    flagged_df = flag_members(
        ids_df, "id", find_candidate_duplicate_ids(ids_df, "id"), "repeated"
    )
    assert {row.id for row in flagged_df.filter("repeated").collect()} == {
        -(2**63),
        -1,
        -2,
        0,
        63,
        100,
        2**63 - 1,
    }


def test_duplicate_check_on_sequential_ids_shuffles_one_row_per_bitmap_word(spark):
    ids_df = spark.range(64_000, numPartitions=4).selectExpr("if(id = 70, 3, id) AS id")
    candidates, shuffled_rows, _ = measure_shuffle_writes(
        spark, find_candidate_duplicate_ids(ids_df, "id").collect
    )
    assert candidates == [(0, 1 << 3)] and shuffled_rows == 1000


def test_detects_unknown_players_without_shuffling_participants(spark, small_dir):
    base_release = CleanRelease.from_folder(spark, small_dir)
    overrides = {
        "players": spark.range(1000).toDF("player_id"),
        "match_players": spark.range(100_000).selectExpr(
            "id",
            "CASE id WHEN 5 THEN NULL WHEN 8 THEN 1000 ELSE id % 1000 END AS player_id",
        ),
    }
    release = CleanRelease(
        spark,
        lambda entity: (
            overrides[entity] if entity in overrides else base_release.table(entity)
        ),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        check_results, shuffled_rows, _ = measure_shuffle_writes(
            spark, lambda: collect_records(run_roster_checks(release))
        )

    (result,) = (row for row in check_results if row["rule"] == "unknown_participant")
    assert (result["evaluated"], result["failed"], result["sample_keys"]) == (
        100_000,
        2,
        "5,8",
    )
    assert shuffled_rows < 20_000
