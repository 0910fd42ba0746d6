"""Monthly monitoring metrics for a release, computed from fixed-memory sketches that merge across partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylake.operators.joins import join_dimension
from rallylake.operators.profile import SKETCH_PRECISION
from rallylake.sources.release import CleanRelease

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
RANK_ERROR = 0.001


def get_dated_slots(release: CleanRelease) -> DataFrame:
    """Return the player slots of all dated matches, valid or not, with each match's month and region."""
    matches_df, sides_df, slots_df = release.tables(
        "matches", "match_sides", "match_players"
    )
    dated_matches_df = matches_df.filter("match_date IS NOT NULL").selectExpr(
        "id AS match_id", "region_id", "trunc(match_date, 'month') AS match_month"
    )
    dated_sides_df = join_dimension(
        sides_df.selectExpr("id AS side_id", "match_id"),
        dated_matches_df,
        "match_id",
        "inner",
    )
    return join_dimension(
        slots_df.select("side_id", "player_id", "player_rating"),
        dated_sides_df,
        "side_id",
        "inner",
    )


def estimate_rating_quantiles(slots_df: DataFrame) -> DataFrame:
    """Compute each month's exact min and max source rating, and approximate quantiles within :data:`RANK_ERROR` in rank."""
    monthly_df = (
        slots_df.filter("player_rating IS NOT NULL")
        .groupBy("match_month")
        .agg(
            F.expr("count(*) AS value_count"),
            F.expr("min(player_rating) AS min_rating"),
            F.expr("max(player_rating) AS max_rating"),
            F.percentile_approx(
                "player_rating", list(QUANTILES.values()), round(1 / RANK_ERROR)
            ).alias("quantiles"),
        )
    )
    return monthly_df.selectExpr(
        "* EXCEPT (quantiles)",
        *(f"quantiles[{index}] AS {name}" for index, name in enumerate(QUANTILES)),
    )


def estimate_active_players(slots_df: DataFrame) -> DataFrame:
    """Estimate the distinct player count in each region, per month and across ALL months.

    The slots are scanned once: a region's overall count comes from the union of its monthly HyperLogLog sketches.
    """
    monthly_df = (
        slots_df.dropna(subset=["player_id", "region_id"])
        .groupBy("region_id", "match_month")
        .agg(
            F.count("*").alias("slots"),
            F.hll_sketch_agg("player_id", SKETCH_PRECISION).alias("players"),
        )
    )
    time_spans_df = monthly_df.selectExpr(
        "*", "explode(array(date_format(match_month, 'yyyy-MM'), 'ALL')) AS time_span"
    )
    return time_spans_df.groupBy("region_id", "time_span").agg(
        F.expr("sum(slots) AS slot_count"),
        F.expr("hll_sketch_estimate(hll_union_agg(players)) AS approx_players"),
    )
