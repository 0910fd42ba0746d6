"""Test the shuffle cost of lineup validation. All rows are synthetic."""

from datetime import date

from rallylake.silver.enrich import check_lineups
from rallylake.sources.scratch import create_literal_df
from tests.support import collect_records, settings, measure_shuffle_writes


def test_shuffles_slots_once_for_counts_and_once_for_membership_join(spark):
    slots_df = spark.range(8000).selectExpr(
        "id",
        "id DIV 4 AS match_id",
        "id DIV 2 AS side_id",
        "id DIV 2 AS team_id",
        "CASE id WHEN 1 THEN 0 WHEN 6 THEN 4 ELSE id END AS player_id",
        "DATE '2024-06-01' AS match_date",
    )
    memberships_df = spark.range(20, 22).selectExpr(
        "10L AS team_id",
        "id AS player_id",
        "date(NULL) AS joined_date",
        "DATE '2024-05-11' + int(id) AS left_date",
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        checked_rows, shuffled_rows, _ = measure_shuffle_writes(
            spark, lambda: collect_records(check_lineups(slots_df, memberships_df))
        )

    def get_ids_above(threshold: int, column: str) -> list[int]:
        return sorted(
            row["id"] for row in checked_rows if (row[column] or 0) > threshold
        )

    assert len(checked_rows) == 8000 and shuffled_rows < 2.1 * 8000
    assert get_ids_above(1, "_slots_on_side") == [0, 1] and get_ids_above(
        1, "_slots_in_match"
    ) == [0, 1, 4, 6]
    assert get_ids_above(0, "history_warning") == [20]


def test_shuffles_full_rows_only_for_dates_outside_a_team_membership_period(spark):
    slots_df = spark.range(8000).selectExpr(
        "id",
        "id DIV 4 AS match_id",
        "id DIV 2 AS side_id",
        "nullif(id DIV 2, 5) AS team_id",
        "id AS player_id",
        "if(id IN (6, 7), NULL, DATE '2024-06-01') AS match_date",
        "sha2(string(id), 512) AS payload",
    )
    may, june, july = (date(2024, month, 1) for month in (5, 6, 7))
    periods = [
        (0, 0, july, None),
        (0, 1, june, june),
        (1, 2, None, may),
        (1, 2, june, None),
        (2, 4, july, may),
        (3, 6, may, None),
        (3, 7, None, None),
        (None, 10, july, None),
        *((team_id, 2 * team_id, may, None) for team_id in range(6, 200)),
    ]
    memberships_df = create_literal_df(
        spark, periods, "team_id long, player_id long, joined_date date, left_date date"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        checked_rows, _, shuffled_bytes = measure_shuffle_writes(
            spark, lambda: collect_records(check_lineups(slots_df, memberships_df))
        )

    assert len(checked_rows) == 8000 and sorted(
        row["id"] for row in checked_rows if row["history_warning"]
    ) == [0, 4, 6]
    assert shuffled_bytes < 64 * 8000
