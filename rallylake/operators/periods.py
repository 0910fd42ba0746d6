"""Operators for rows with date ranges. Both bounds are inclusive, and a null end date means open-ended."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rallylake.functions.calendar import coalesce_end_date, coalesce_start_date
from rallylake.operators.ordering import MaxBefore, Previous, with_window_measures


def flag_overlaps(
    df: DataFrame,
    group_cols: Sequence[str],
    start_col: str,
    end_col: str,
    tiebreak_col: str,
) -> DataFrame:
    """Flag periods that start on or before the end date of an earlier period in their group.

    ``overlaps_previous`` checks only the immediately preceding period. ``overlaps_earlier`` checks all earlier ones,
    so it also detects overlaps between non-adjacent periods. A period with a null start date is never flagged.
    """
    order_by = [F.asc_nulls_first(start_col), F.asc_nulls_last(end_col), tiebreak_col]
    end_date = coalesce_end_date(end_col)
    windowed_df = with_window_measures(
        df,
        group_cols,
        order_by,
        _previous_end=Previous(end_date),
        _latest_end=MaxBefore(end_date),
    )
    return windowed_df.selectExpr(
        "* EXCEPT (_previous_end, _latest_end)",
        f"({start_col} <= _previous_end) IS TRUE AS overlaps_previous",
        f"({start_col} <= _latest_end) IS TRUE AS overlaps_earlier",
    )


def collect_periods(
    df: DataFrame, group_cols: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Aggregate each group into ``periods``, an array of ``start``/``end`` structs covering the same days as its rows.

    Only the longest period per start date is kept, so the array size is bounded by the number of dates, not rows.
    """
    longest_periods_df = df.groupBy(*group_cols, F.col(start_col).alias("start")).agg(
        F.expr(f"if(bool_or({end_col} IS NULL), NULL, max({end_col}))").alias("end")
    )
    return longest_periods_df.groupBy(*group_cols).agg(
        F.collect_list(F.struct("start", "end")).alias("periods")
    )


def merge_periods(
    df: DataFrame, group_cols: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Merge each group's overlapping periods into disjoint intervals from ``first_day`` to ``last_day``.

    Periods that end before they start are dropped. Each window partition has one row per start date, so its size is
    bounded by the number of dates.
    """
    longest_periods_df = (
        df.select(
            *group_cols,
            coalesce_start_date(start_col).alias("first_day"),
            coalesce_end_date(end_col).alias("last_day"),
        )
        .filter("first_day <= last_day")
        .groupBy(*group_cols, "first_day")
        .agg(F.max("last_day").alias("last_day"))
    )
    start_window = Window.partitionBy(*group_cols).orderBy("first_day")
    max_preceding_end = F.max("last_day").over(
        start_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        longest_periods_df.withColumn(
            "after_gap", F.col("first_day") > max_preceding_end
        )
        .withColumn("span", F.count_if("after_gap").over(start_window))
        .groupBy(*group_cols, "span")
        .agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
        .drop("span")
    )


def resolve_owners_by_day(
    intervals_df: DataFrame,
    days_df: DataFrame,
    group_cols: Sequence[str],
    owner_col: str,
) -> DataFrame:
    """Return the active ``owner_count`` and the ``sole_owner``, if any, for each group and ``day`` in ``days_df``.

    Owners must be integers, and each owner's intervals within a group must be disjoint. To avoid a range join, each
    interval increments a running count on its first day and decrements it after its last. A running XOR of the owner
    ids cancels out in the same way, so it equals the owner's id whenever exactly one is active.
    """
    changes_df = intervals_df.selectExpr(
        *group_cols,
        f"{owner_col} AS toggled",
        "stack(2, first_day, 1, date_add(last_day, 1), -1) AS (day, change)",
    )
    daily_df = (
        changes_df.unionByName(
            days_df.selectExpr(*group_cols, "day", "0L AS toggled", "0 AS change")
        )
        .groupBy(*group_cols, "day")
        .agg(
            F.expr("sum(change) AS net"),
            F.expr("bit_xor(toggled) AS toggled"),
            F.expr("any(change = 0) AS asked"),
        )
    )
    running_window = Window.partitionBy(*group_cols).orderBy("day")
    return (
        daily_df.withColumns(
            {
                "owner_count": F.sum("net").over(running_window),
                "owners": F.bit_xor("toggled").over(running_window),
            }
        )
        .filter("asked")
        .selectExpr(
            *group_cols,
            "day",
            "owner_count",
            "if(owner_count = 1, owners, NULL) AS sole_owner",
        )
    )
