"""Test physical plan properties that affect scalability but are not visible in query results."""

import re
from datetime import date

import pytest

from rallylake.gold.analytics import Analytics
from rallylake.gold.as_of import MonthEnds, count_where
from rallylake.operators.dedupe import select_best_rows, count_distinct_rows
from rallylake.operators.joins import join_dimension
from rallylake.operators.keys import count_failures
from rallylake.silver import cross_checks, views
from rallylake.sources.catalog import ASSESSMENTS
from rallylake.sources.lineage import count_record_versions
from rallylake.sources.release import CleanRelease, RawRelease
from tests.support import settings

# Lower the thresholds so Spark plans a few thousand rows as it would terabytes of data.
LARGE_DATASET_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def final_plan(spark, capsys):
    def execute_and_explain(df) -> str:
        with settings(spark, LARGE_DATASET_CONF):
            df.collect()
            df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return execute_and_explain


def test_skew_join_optimization_applies_with_aggregated_dimension(spark, final_plan):
    fact_df = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 1, id) AS key", "id AS payload"
    )
    dimension_df = select_best_rows(
        spark.range(30_000).selectExpr("id AS key", "id AS label"), "key", ["label"]
    )
    assert "SortMergeJoin(skew=true)" in final_plan(
        join_dimension(fact_df, dimension_df, "key")
    )


def test_failure_samples_are_limited_before_shuffle_and_share_scan_with_totals(
    spark, final_plan
):
    checks_df = spark.range(5000).selectExpr(
        "id % 2 AS rule", "id AS key", "id % 3 = 0 AS failed"
    )
    plan = final_plan(count_failures(checks_df, ["rule"]))
    assert re.search(r"WindowGroupLimit.*Partial", plan) and plan.count("Range (") == 1


def test_only_rows_with_duplicate_keys_are_shuffled_twice(spark, final_plan):
    df = spark.range(5000).selectExpr(
        "nullif(id % 4990, 7) AS key", "id % 4995 AS payload"
    )
    plan = final_plan(count_distinct_rows(df, "key"))
    assert (
        plan.count("Range (") == 2
    ), "the keys are read once for counting, and the full rows once"
    assert (
        len(re.findall(r"- Exchange hashpartitioning", plan)) == 3
        and "ReusedExchange" in plan
    )
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_career_totals_are_aggregated_before_exploding_months(spark, final_plan):
    months = MonthEnds(date(2025, 12, 20), date(2024, 1, 1))
    matches_df = spark.range(720).selectExpr(
        "date_add(DATE '2024-01-01', int(id)) AS day", "1 AS player_id"
    )
    totals_df = months.totals(matches_df, "day", ["player_id"], played=count_where())
    plan = final_plan(totals_df)
    assert plan.count("Generate") == 1 and plan.index("Generate") < plan.index(
        "HashAggregate"
    )
    assert sorted(row.played for row in totals_df.collect())[::23] == [31, 720]


def test_records_are_hashed_once(spark, small_dir, final_plan):
    plan = final_plan(
        count_record_versions(
            RawRelease.from_folder(spark, small_dir).rows(ASSESSMENTS), "id"
        )
    )
    assert "sha2" not in plan, "both sides of the join must read the stored hashes"


def test_selecting_ids_from_clean_table_prunes_other_columns(
    spark, small_dir, final_plan
):
    plan = final_plan(
        CleanRelease.from_folder(spark, small_dir).table("players").select("player_id")
    )
    assert (
        "PushedFilters: [IsNotNull(player_id)], ReadSchema: struct<player_id:bigint>"
        in plan
    )


def test_player_matches_are_derived_without_shuffle(spark, small_dir, final_plan):
    assert "Exchange" not in final_plan(
        Analytics(CleanRelease.from_folder(spark, small_dir)).player_matches()
    )


@pytest.mark.parametrize(
    "build", [views.player_match_history, cross_checks.competition_checks]
)
def test_sources_are_scanned_once_and_equi_joined_without_forced_broadcast(
    spark, small_dir, final_plan, build
):
    plan = final_plan(build(CleanRelease.from_folder(spark, small_dir)))
    assert not re.search("Cartesian|Broadcast|EvalPython", plan)
    assert plan.count("FileScan") == 5


@pytest.mark.parametrize(
    ("wanted", "reads_the_delivery"),
    [
        ([Analytics.match_sides], True),
        ([Analytics.match_sides, Analytics.player_matches], False),
    ],
)
def test_validated_matches_are_materialized_only_for_multiple_consumers(
    spark, small_dir, wanted, reads_the_delivery
):
    files = (
        Analytics(CleanRelease.from_folder(spark, small_dir), wanted=wanted)
        .match_sides()
        .inputFiles()
    )
    assert {"rallylake-played_matches" not in file for file in files} == {
        reads_the_delivery
    }
