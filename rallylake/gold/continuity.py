"""Partnership continuity metrics: duration, regularity and exclusivity for each pair of players."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rallylake.functions.calendar import day_literal
from rallylake.functions.scoring import snap_to_zero
from rallylake.gold.ratings import compute_rating_deltas
from rallylake.gold.resolution import PAIR_KEY, find_shared_membership_periods
from rallylake.operators.joins import left_join_all, join_dimension
from rallylake.operators.periods import merge_periods
from rallylake.sources.scratch import materialize


def partnership_continuity(
    rated: DataFrame, spells: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return one row per pair that formed a side in a rated match, regardless of team.

    ``membership_days`` counts the days between the release's first and last match on which both players shared a team.
    Matches are aggregated by day before sorting, so the date range bounds the window partition of even a skewed pair.
    """
    sides_df = (
        compute_rating_deltas(rated)
        .filter("seat % 2 = 0")
        .withColumn("player_two", F.expr("players[seat + 1]"))
    )
    daily_df = sides_df.groupBy(
        F.col("player_id").alias("player_one"), "player_two", "match_date"
    ).agg(F.count("*").alias("matches"), F.sum("delta").alias("gain"))
    prev_match_date = F.lag("match_date").over(
        Window.partitionBy(*PAIR_KEY).orderBy("match_date")
    )
    pairs_df = (
        daily_df.withColumn("break", F.datediff("match_date", prev_match_date))
        .groupBy(*PAIR_KEY)
        .agg(
            F.sum("matches").alias("matches_together"),
            F.expr(
                "count_if(break IS NULL OR break >= dayofmonth(match_date)) AS active_months"
            ),
            F.max("break").alias("longest_break"),
            snap_to_zero(F.sum("gain")).alias("rating_gain"),
        )
    )
    pairs_df = materialize(pairs_df, "pairs")

    min_date, max_date = map(
        day_literal, matches.agg(F.min("match_date"), F.max("match_date")).first()
    )
    shared_periods_df = find_shared_membership_periods(
        pairs_df.select(*PAIR_KEY), spells
    ).withColumns(
        {
            "first_day": F.greatest("first_day", min_date),
            "last_day": F.least("last_day", max_date),
        }
    )
    membership_df = (
        merge_periods(shared_periods_df, PAIR_KEY, "first_day", "last_day")
        .groupBy(*PAIR_KEY)
        .agg(F.expr("sum(datediff(last_day, first_day) + 1) AS membership_days"))
    )
    grouped_by_player = pairs_df.select(
        F.explode(F.array(*PAIR_KEY)).alias("player_id"), "matches_together"
    ).groupBy("player_id")
    enriched_df = left_join_all(pairs_df, PAIR_KEY, membership_df)
    for player_col in PAIR_KEY:
        enriched_df = join_dimension(
            enriched_df,
            grouped_by_player.sum("matches_together").toDF(
                player_col, f"{player_col}_matches"
            ),
            player_col,
        )
    return enriched_df.selectExpr(
        *PAIR_KEY,
        "matches_together",
        "active_months",
        "longest_break",
        *(
            f"matches_together / {player_col}_matches AS {player_col}_share"
            for player_col in PAIR_KEY
        ),
        "coalesce(membership_days, 0) AS membership_days",
        "rating_gain",
    )
