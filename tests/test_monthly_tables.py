"""Test partition overwrites and pruning for fact tables partitioned by month."""

import re
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest

from rallylake.errors import MissingTableError, PublishError
from rallylake.sources.metastore import register_tables
from rallylake.sources.monthly import MonthlyTable
from rallylake.sources.scratch import create_literal_df
from tests.support import get_executed_plan

JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in (1, 2, 3, 4))
STORED_ROWS = [
    (1, 1, date(2024, 1, 31)),
    (1, 2, date(2024, 1, 31)),
    (2, 1, FEBRUARY),
    (3, 1, date(2024, 2, 20)),
    (4, 1, MARCH),
]


def create_match_sides_df(spark, *rows):
    return create_literal_df(spark, rows, "match_id long, side int, match_date date")


def collect_sorted_rows(df):
    return sorted(map(tuple, df.select("match_id", "side", "match_date").collect()))


@pytest.fixture
def table(spark, lake):
    table = MonthlyTable(
        lake, "gold/sides", ["match_id", "side"], "match_date", "month"
    )
    with pytest.raises(MissingTableError):
        table.read()
    assert table.restate(create_match_sides_df(spark, *STORED_ROWS)) == [
        JANUARY,
        FEBRUARY,
        MARCH,
    ]
    return table


def corrupt_month_partition(table, month):
    """Corrupt a month partition's files so that any query that scans them fails."""
    for file in table.read(since=month, until=month).inputFiles():
        Path(urlparse(file).path).write_text(
            "made up for the test: this is not Parquet"
        )


def test_restate_rewrites_only_affected_partitions_and_is_idempotent(spark, table):
    files_before = set(table.read().inputFiles())
    new_rows = [(5, 1, date(2024, 1, 2)), (6, 1, APRIL)]
    for _ in range(2):
        assert table.restate(create_match_sides_df(spark, *new_rows)) == [
            JANUARY,
            APRIL,
        ]
        assert collect_sorted_rows(table.read()) == [*STORED_ROWS, *new_rows]
    assert files_before & set(table.read().inputFiles()) == {
        file for file in files_before if "month=2024-01" not in file
    }
    assert (
        table.restate(create_match_sides_df(spark)) == []
        and table.lake.version(table.table).number == 3
    )


def test_rescheduled_or_withdrawn_match_is_removed_from_old_partition(spark, table):
    restated_months = table.restate(
        create_match_sides_df(spark, (1, 1, APRIL)),
        withdrawn=create_match_sides_df(spark, (3, None, None), (9, None, None)),
    )
    assert restated_months == [JANUARY, FEBRUARY, APRIL] and table.months() == [
        FEBRUARY,
        MARCH,
        APRIL,
    ]
    assert collect_sorted_rows(table.read()) == [
        (1, 1, APRIL),
        (2, 1, FEBRUARY),
        (4, 1, MARCH),
    ]


@pytest.mark.parametrize(
    "rows", [[(7, 1, None)], [(7, None, MARCH)], [(7, 1, MARCH), (7, 1, APRIL)]]
)
def test_invalid_delivery_leaves_table_unchanged(spark, table, rows):
    with pytest.raises(PublishError):
        table.restate(create_match_sides_df(spark, *rows))
    assert collect_sorted_rows(table.read()) == STORED_ROWS


def test_as_of_read_prunes_later_partitions(table):
    corrupt_month_partition(table, MARCH)
    as_of_df = table.read(until=date(2024, 2, 10))
    assert (
        collect_sorted_rows(as_of_df) == STORED_ROWS[:3]
        and collect_sorted_rows(table.read(until=date(2023, 1, 1))) == []
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*month#\d+ <= 2024-02-10",
        get_executed_plan(as_of_df),
    )


def test_in_months_of_uses_dynamic_partition_pruning(spark, table):
    corrupt_month_partition(table, MARCH)
    dates_df = spark.range(40).selectExpr("date_add(DATE '2023-12-01', int(id))")
    assert collect_sorted_rows(table.in_months_of(dates_df)) == STORED_ROWS[:2]
    assert re.search(
        r"PartitionFilters: \[.*dynamicpruning",
        get_executed_plan(table.in_months_of(dates_df)),
        re.DOTALL,
    )


def test_catalog_query_reads_current_partitions_with_pruning(spark, table):
    table.restate(create_match_sides_df(spark, (5, 1, JANUARY)))
    register_tables(table.lake, "monthly")
    corrupt_month_partition(table, MARCH)
    result_df = spark.newSession().sql(
        "SELECT * FROM monthly.gold_sides WHERE month < DATE '2024-03-01'"
    )
    assert collect_sorted_rows(result_df) == [*STORED_ROWS[:4], (5, 1, JANUARY)]
