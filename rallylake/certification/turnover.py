"""Estimate player turnover and rating drift between deliveries from compact stored snapshots.

A snapshot stores :mod:`sketches` of a delivery's player IDs and ratings, so its size is bounded regardless of the
delivery's size. Any two snapshots can be compared without their source data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylake.certification.sketches import (
    build_sketch_diff_exprs,
    build_sketch_aggregates,
)
from rallylake.operators.joins import join_dimension
from rallylake.sources.lake import Lake
from rallylake.sources.monthly import MonthlyTable
from rallylake.sources.release import CleanRelease


def get_snapshot_store(lake: Lake) -> MonthlyTable:
    """Return the table that stores one snapshot per delivery. Adding a snapshot does not modify the others."""
    comment = "Sketches of each delivery's players and ratings"
    return MonthlyTable(
        lake,
        "operations/delivery_snapshots",
        ["batch_month"],
        "batch_month",
        "month",
        comment,
    )


def delivered_slots(release: CleanRelease) -> DataFrame:
    """Return each slot's ``player_id`` and ``player_rating``, with the ``batch_month`` its match was delivered in."""
    batches, matches, sides, slots = release.tables(
        "batches", "matches", "match_sides", "match_players"
    )
    months = batches.filter("batch_date IS NOT NULL").selectExpr(
        "id AS batch_id", "batch_date AS batch_month"
    )
    matches = join_dimension(
        matches.selectExpr("id AS match_id", "batch_id"), months, "batch_id", "inner"
    )
    sides = join_dimension(
        sides.selectExpr("id AS side_id", "match_id"), matches, "match_id", "inner"
    )
    slots = join_dimension(
        slots.filter("player_id IS NOT NULL"), sides, "side_id", "inner"
    )
    return slots.select("batch_month", "player_id", "player_rating")


def build_monthly_snapshots(slots: DataFrame) -> DataFrame:
    """Aggregate slots into one snapshot row per ``batch_month``. Each month is computed independently."""
    by_month = slots.groupBy("batch_month")
    return by_month.agg(
        F.count("*").alias("slot_count"),
        *build_sketch_aggregates("player_id", "player_rating"),
    )


def compare_snapshots(snapshots: DataFrame) -> DataFrame:
    """Estimate the players gained, lost and retained between consecutive snapshots.

    Also report the shift in three rating quantiles, which is null if either delivery has no ratings.
    """
    # Apply the window to the month column only, so the sketches do not pass through it.
    months = snapshots.selectExpr(
        "batch_month", "lag(batch_month) OVER (ORDER BY batch_month) AS prior_month"
    )
    pairs = months.join(
        snapshots.selectExpr("batch_month", "struct(*) AS now"), "batch_month"
    ).join(
        snapshots.selectExpr("batch_month AS prior_month", "struct(*) AS before"),
        "prior_month",
    )
    return pairs.selectExpr(
        "batch_month",
        "prior_month",
        "now.slot_count",
        *build_sketch_diff_exprs("now", "before"),
    )
