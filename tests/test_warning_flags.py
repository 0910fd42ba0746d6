"""Test that warning checks do not shuffle rows that cannot be flagged."""

from rallylake.silver.enrich import flag_side_count, flag_team_overlaps
from tests.support import collect_records, settings, measure_shuffle_writes

PAYLOAD = "sha2(string(id), 512) AS payload"


def collect_flags_with_shuffle_check(spark, add_flags, df) -> list[dict]:
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        rows, _, shuffled_bytes = measure_shuffle_writes(
            spark, lambda: collect_records(add_flags(df))
        )
    assert sorted(row["id"] for row in rows) == list(range(8000))
    assert shuffled_bytes < 32 * 8000
    return rows


def get_flagged_ids(rows: list[dict], flag_column: str) -> list[int]:
    return sorted(row["id"] for row in rows if row[flag_column] is not False)


def test_only_matches_with_invalid_side_count_are_shuffled(spark):
    sides_df = spark.range(8000).selectExpr(
        "id", "CASE id WHEN 2 THEN 0 WHEN 9 THEN NULL ELSE id DIV 2 END AS match_id"
    )
    rows = collect_flags_with_shuffle_check(
        spark, flag_side_count, sides_df.selectExpr("*", PAYLOAD)
    )
    assert get_flagged_ids(rows, "side_count_warning") == [0, 1, 2, 3, 8]


def test_only_repeated_memberships_are_sorted(spark):
    memberships_df = spark.range(8000).selectExpr(
        "id",
        "id DIV 4 AS team_id",
        "if(id < 3, 0, id) AS player_id",
        "DATE '2024-01-01' + int(id % 4 * 10) AS joined_date",
        "joined_date + if(id = 0, 100, 1) AS left_date",
        PAYLOAD,
    )
    rows = collect_flags_with_shuffle_check(spark, flag_team_overlaps, memberships_df)
    assert get_flagged_ids(rows, "overlaps_previous") == [1] and get_flagged_ids(
        rows, "overlaps_earlier"
    ) == [1, 2]
