"""Incremental loading of a delivery's matches into a fact table partitioned by month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylake.functions.calendar import day_literal
from rallylake.operators.id_sets import build_id_set, count_distinct_ids
from rallylake.operators.joins import left_join_all
from rallylake.sources.lake import Lake
from rallylake.sources.monthly import MonthlyTable
from rallylake.sources.release import CleanRelease

MONTH = "match_month"


def get_side_store(lake: Lake) -> MonthlyTable:
    """Return the table that accumulates match sides across all deliveries."""
    keys = "match_id", "team_number"
    return MonthlyTable(
        lake,
        "gold/monthly_match_sides",
        keys,
        "match_date",
        MONTH,
        "Each side of each sound match",
    )


def split_latest_delivery(
    matches_df: DataFrame, release: CleanRelease
) -> tuple[DataFrame, DataFrame]:
    """Split matches into those from an earlier batch or no dated batch, and those from a batch on the release date."""
    latest_batches_df = release.table("batches").filter(
        F.col("batch_date") == day_literal(release.release_date())
    )
    latest_batches_df = latest_batches_df.selectExpr("id AS batch_id")
    return matches_df.join(latest_batches_df, "batch_id", "left_anti"), matches_df.join(
        latest_batches_df, "batch_id", "left_semi"
    )


def restate_sides(store: MonthlyTable, delivery_df: DataFrame) -> DataFrame:
    """Merge a delivery into the store. Return each month's side counts before and after, and a ``restated`` flag."""
    counts_before_df = (
        store.read().groupBy(MONTH).agg(F.count("*").alias("sides_before"))
    )
    restated_months = store.restate(delivery_df)
    counts_after_df = store.read().groupBy(MONTH).agg(F.count("*").alias("sides_after"))
    is_restated = (
        F.col(MONTH).isin(*map(day_literal, restated_months)).alias("restated")
    )
    return (
        left_join_all(counts_after_df, MONTH, counts_before_df)
        .fillna(0)
        .select(MONTH, "sides_before", "sides_after", is_restated)
    )


def compute_monthly_totals(store: MonthlyTable, cutoff: date) -> DataFrame:
    """Total the sides, distinct players and points per month as of ``cutoff``, without scanning later partitions."""
    sides_df = store.read(until=cutoff)
    totals_df = sides_df.groupBy(MONTH).agg(
        F.count("*").alias("as_of_sides"), F.sum("points_for").alias("as_of_points")
    )
    player_id_set = build_id_set(
        sides_df.selectExpr(MONTH, "explode(array(player_one, player_two)) AS player"),
        "player",
        [MONTH],
    )
    return left_join_all(
        totals_df, MONTH, count_distinct_ids(player_id_set, [MONTH], "as_of_players")
    ).select(MONTH, "as_of_sides", "as_of_players", "as_of_points")
