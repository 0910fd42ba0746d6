"""Plausibility metrics for a release, whose data can pass every rule and still be unrealistically uniform or skewed.

Each metric reports its sample size in ``evaluated``, and is null when the sample is empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylake.certification.snapshots import RELEASE_METRICS
from rallylake.concurrency import run_concurrently
from rallylake.operators.joins import left_join_all, union_all
from rallylake.operators.percentiles import interpolated_percentiles
from rallylake.sources.scratch import materialize

PLAUSIBILITY_METRICS = RELEASE_METRICS.with_optional("evaluated bigint")


def measure_plausibility(
    played_df: DataFrame, matches_df: DataFrame, players_df: DataFrame
) -> DataFrame:
    """Compute ``metric``, ``evaluated`` and ``observed`` from played matches and the clean match and player tables."""
    facts_df = left_join_all(
        played_df, "match_id", matches_df.selectExpr("id AS match_id", "region_id")
    ).selectExpr(
        "match_date",
        "region_id",
        "if(one.team_rating <> two.team_rating, (one.team_rating < two.team_rating) = (winner = 1), NULL) AS upset",
        "abs(one.points - two.points) AS margin",
        "array(one.player_one, one.player_two) AS ones",
        "array(two.player_one, two.player_two) AS twos",
    )
    facts_df, players_df = run_concurrently(
        played_df.sparkSession,
        lambda: materialize(facts_df, "match-facts"),
        lambda: materialize(
            players_df.select("player_id", "name", "rating", "confidence_score"),
            "players",
        ),
    )
    metric_groups = run_concurrently(
        played_df.sparkSession,
        lambda: _compute_match_metrics(facts_df),
        lambda: _compute_player_metrics(players_df, facts_df),
    )
    return union_all(metric_df for group in metric_groups for metric_df in group)


def _compute_match_metrics(facts_df: DataFrame) -> list[DataFrame]:
    monthly_counts_df = facts_df.groupBy(F.trunc("match_date", "month")).count()
    region_counts_df = (
        facts_df.filter("region_id IS NOT NULL").groupBy("region_id").count()
    )
    return [
        _aggregate_metric(
            monthly_counts_df,
            "monthly_variation",
            "count(*)",
            "stddev_pop(count) / avg(count)",
        ),
        _aggregate_metric(
            facts_df, "weekend_share", "count(*)", "avg(int(weekday(match_date) >= 5))"
        ),
        _aggregate_metric(
            region_counts_df,
            "region_concentration",
            "sum(count)",
            "max(count) / sum(count)",
        ),
        _aggregate_metric(facts_df, "upset_rate", "count(upset)", "avg(int(upset))"),
        _aggregate_metric(
            interpolated_percentiles(facts_df, "margin", median=0.5),
            "median_margin",
            "value_count",
            "median",
        ),
    ]


def _compute_player_metrics(
    players_df: DataFrame, facts_df: DataFrame
) -> list[DataFrame]:
    opponent_pairs_df = (
        facts_df.selectExpr("explode(ones) AS one", "twos")
        .selectExpr("one", "explode(twos) AS two")
        .groupBy(
            F.least("one", "two").alias("low"), F.greatest("one", "two").alias("high")
        )
        .count()
    )
    # Each player faces two opponents per match, so halve the sum to get the match count.
    match_stats_df = (
        opponent_pairs_df.selectExpr("explode(array(low, high)) AS player_id", "count")
        .groupBy("player_id")
        .agg(
            F.expr("sum(count) / 2 AS match_count"),
            F.expr("max(count) AS most_meetings"),
        )
    )
    player_stats_df = left_join_all(players_df, "player_id", match_stats_df)
    valid_confidence_df = player_stats_df.filter(
        "confidence_score BETWEEN 0 AND 1"
    ).selectExpr("confidence_score AS x", "zeroifnull(match_count) AS y")
    has_variance_sql = "min(x) < max(x) AND min(y) < max(y)"
    pearson_sql = f"if({has_variance_sql}, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)), NULL)"
    name_counts_df = players_df.filter("name IS NOT NULL").groupBy("name").count()
    rating_percentiles_df = interpolated_percentiles(
        players_df, "rating", median=0.5, elite=0.99
    )
    return [
        _aggregate_metric(
            player_stats_df,
            "repeat_opponent",
            "count(match_count)",
            "avg(most_meetings / match_count)",
        ),
        _aggregate_metric(
            name_counts_df,
            "shared_names",
            "sum(count)",
            "sum(if(count > 1, count, 0)) / sum(count)",
        ),
        _aggregate_metric(
            rating_percentiles_df, "elite_separation", "value_count", "elite - median"
        ),
        _aggregate_metric(
            valid_confidence_df, "confidence_correlation", "count(*)", pearson_sql
        ),
    ]


def _aggregate_metric(
    df: DataFrame, metric: str, count_sql: str, value_sql: str
) -> DataFrame:
    return df.selectExpr(
        f"'{metric}' metric",
        f"coalesce({count_sql}, 0) evaluated",
        f"double({value_sql}) observed",
    )
