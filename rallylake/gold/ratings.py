"""Rating products: events, daily history, current standings, reliability, pools and monthly snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rallylake.functions.scoring import (
    assign_band,
    clamp,
    comparable_measure,
    decay_weight,
)
from rallylake.gold.as_of import AsOf, MergeableAggregate, count_where
from rallylake.gold.method import EloConfig
from rallylake.gold.replay import (
    MATCH_ORDER_COLUMNS,
    find_connected_components,
    replay_matches,
)
from rallylake.operators.joins import left_join_all, join_dimension
from rallylake.operators.ordering import add_global_row_number, add_group_row_number
from rallylake.sources.scratch import materialize

RELIABILITY_BANDS = {"VERY_HIGH": 90, "HIGH": 75, "MODERATE": 50, "LOW": 25}
LONG_CAREER_MATCHES = 100_000


def foursomes(played: DataFrame) -> DataFrame:
    """Return each played match with its winner and an array of its four ``players``, side 1 first."""
    players_expr = "array(one.player_one, one.player_two, two.player_one, two.player_two) AS players"
    return played.selectExpr(
        "match_id", "match_date", "batch_id", "winner", players_expr
    )


def add_batch_sequence(matches: DataFrame, batches: DataFrame) -> DataFrame:
    """Add the ``batch_sequence`` column, which orders matches within a day."""
    batch_sequences = batches.selectExpr("id AS batch_id", "batch_sequence")
    return join_dimension(matches, batch_sequences, "batch_id").fillna(
        0, ["batch_sequence"]
    )


def rate_matches(matches: DataFrame, batches: DataFrame, rules: EloConfig) -> DataFrame:
    """Compute Elo ratings by replaying matches in date order, and in batch order within a day."""
    return replay_matches(add_batch_sequence(matches, batches), rules)


def rating_events(rated: DataFrame) -> DataFrame:
    """Return one row per match and player, with the expected result, rating delta, and pre- and post-match ratings."""
    numbered, _ = add_global_row_number(
        rated.drop("match_counts"), MATCH_ORDER_COLUMNS, "event_number"
    )
    return compute_rating_deltas(numbered).select(
        "match_id",
        "player_id",
        "match_date",
        "event_number",
        "won",
        "pre_rating",
        "expected",
        "k_factor",
        "delta",
        "post_rating",
    )


def compute_rating_deltas(rated: DataFrame) -> DataFrame:
    """Explode rated matches to one row per ``seat``, with that player's ratings, ``expected`` result and ``delta``."""
    return _explode_players(rated).withColumns(
        {
            "pre_rating": F.expr("pre_ratings[seat]"),
            "post_rating": F.expr("post_ratings[seat]"),
            "delta": F.expr(
                "if(seat < 2, 1, -1) * k_factor * (double(winner = 1) - expected)"
            ),
            "expected": F.expr("if(seat < 2, expected, 1 - expected)"),
        }
    )


def rating_history(
    rated: DataFrame, long_career: int = LONG_CAREER_MATCHES
) -> DataFrame:
    """Return each player's end-of-day rating and cumulative win/loss record for every day they played.

    Events are normally shuffled once, by player. If any player has more than ``long_career`` matches, they are first
    aggregated by day in a separate shuffle. This limits skew: a task then receives at most one row per player and day.
    """
    events = _explode_players(rated).selectExpr(
        "player_id",
        "match_date",
        "match_id",
        "post_ratings[seat] AS rating",
        "match_counts[seat] AS played",
        "won",
    )
    if rated.filter(F.array_max("match_counts") > long_career).count() == 0:
        events = events.repartition("player_id")
    daily_ratings = events.groupBy(
        "player_id", F.col("match_date").alias("rating_date")
    ).agg(
        F.expr("max_by(match_id, played) AS last_match_id"),
        F.expr("max_by(rating, played) AS rating"),
        F.expr("max(played) AS match_count"),
        F.expr("count_if(won) AS day_wins"),
    )
    player_window = Window.partitionBy("player_id").orderBy("rating_date")
    cumulative_wins = F.sum("day_wins").over(
        player_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily_ratings.select(
        "player_id",
        "rating_date",
        "last_match_id",
        "rating",
        (F.col("rating") - F.lag("rating").over(player_window)).alias("rating_change"),
        "match_count",
        cumulative_wins.alias("wins"),
        (F.col("match_count") - cumulative_wins).alias("losses"),
        F.lead("rating_date").over(player_window).isNull().alias("is_current"),
    )


def player_standings(
    players: DataFrame, history: DataFrame, as_of: AsOf, rules: EloConfig
) -> DataFrame:
    """Return every known player's latest computed rating and win/loss record, along with their source rating."""
    join_key = as_of.key("player_id")
    latest_ratings = as_of.totals(
        history,
        "rating_date",
        ["player_id"],
        rating=MergeableAggregate("struct(rating_date, rating)", "max"),
        **{
            name: MergeableAggregate(name, "max")
            for name in ("match_count", "wins", "losses")
        },
        last_match_date=MergeableAggregate("rating_date", "max"),
    ).withColumn("rating", F.col("rating.rating"))
    source_ratings = as_of.each(players).selectExpr(
        *join_key, "rating AS source_rating"
    )
    return (
        left_join_all(source_ratings, join_key, latest_ratings)
        .fillna({"rating": rules.initial, "match_count": 0, "wins": 0, "losses": 0})
        .selectExpr(
            "* EXCEPT (source_rating)",
            "source_rating",
            "rating - source_rating AS source_difference",
        )
    )


def current_ratings(standings: DataFrame) -> DataFrame:
    """Add a unique, consecutive ``overall_rank`` to the standings, breaking rating ties by player id."""
    ranked, _ = add_global_row_number(
        standings, [comparable_measure("rating").desc(), "player_id"], "overall_rank"
    )
    return ranked


def player_activity(
    players: DataFrame, player_matches: DataFrame, as_of: AsOf
) -> DataFrame:
    """Return every known player with their ``match_count``, ``wins`` and ``idle_days`` since their last match."""
    join_key = as_of.key("player_id")
    aggs = {
        "match_count": count_where(),
        "wins": count_where("won"),
        "last_match": MergeableAggregate("match_date", "max"),
    }
    match_stats = as_of.totals(player_matches, "match_date", ["player_id"], **aggs)
    match_stats = match_stats.withColumn("idle_days", as_of.age("last_match"))
    return left_join_all(as_of.each(players), join_key, match_stats).fillna(
        0, ["match_count", "wins"]
    )


def rating_reliability(activity: DataFrame, as_of: AsOf) -> DataFrame:
    """Score each rating's reliability as a weighted geometric mean of match volume, recency and source confidence.

    Source confidence should be a fraction but sometimes arrives as a percentage, so values above 1 are rescaled.
    """
    volume = 1.0 - F.exp(-F.col("match_count") / 10.0)
    recency = F.coalesce(decay_weight("idle_days", 180), F.lit(0.25))
    confidence = F.expr(
        "coalesce(if(confidence_score > 1, confidence_score / 100, confidence_score), 0.5D)"
    )
    reliability = F.lit(100.0)
    for factor, weight in ((volume, 0.5), (recency, 0.3), (confidence, 0.2)):
        reliability = reliability * F.pow(clamp(factor, 1e-9), weight)
    return activity.withColumn("reliability", reliability).select(
        *as_of.key("player_id"),
        "match_count",
        "idle_days",
        "reliability",
        F.expr("200 - 2 * reliability AS uncertainty"),
        assign_band(
            comparable_measure("reliability"), RELIABILITY_BANDS, "VERY_LOW"
        ).alias("band"),
    )


def player_pools(matches: DataFrame) -> DataFrame:
    """Assign every player with a match to a pool: their connected component in the match graph.

    Ratings are only comparable within a pool. The ``pool_id`` is the smallest player id in the pool.
    """
    matches = matches.selectExpr("0L AS step", "players")
    # Attribute each match to its first player so that it is counted only once.
    match_counts = matches.groupBy(F.col("players")[0].alias("player_id")).count()
    members = materialize(
        left_join_all(find_connected_components(matches), "player_id", match_counts),
        "pool-members",
    )
    pools = members.groupBy("group").agg(
        F.expr("min(player_id) AS pool_id"),
        F.expr("count(*) AS pool_players"),
        F.expr("sum(count) AS pool_matches"),
    )
    return join_dimension(members, pools, "group", "inner").select(
        "player_id", "pool_id", "pool_players", "pool_matches"
    )


def monthly_snapshots(history: DataFrame, as_of: AsOf) -> DataFrame:
    """Return every rated player's month-end standing and rank, forward-filling the standing over inactive months."""
    active_months = history.groupBy(
        "player_id", F.trunc("rating_date", "month").alias("month")
    ).agg(
        F.expr("max_by(rating, rating_date) AS rating"),
        F.expr("max(match_count) AS match_count"),
        F.expr("max(rating_date) AS last_match_date"),
    )
    player_window = Window.partitionBy("player_id").orderBy("month")
    intervals = active_months.withColumns(
        {
            "until": F.coalesce(
                F.date_sub(F.lead("month").over(player_window), 1), as_of.column
            ),
            "played": F.col("match_count")
            - F.lag("match_count", default=0).over(player_window),
        }
    )
    month_offset_expr = "explode(sequence(0, int(months_between(trunc(until, 'month'), month)))) AS months_later"
    snapshots = intervals.selectExpr("*", month_offset_expr).selectExpr(
        "player_id",
        "add_months(month, months_later) AS snapshot_month",
        "rating",
        "match_count",
        "last_match_date",
        "if(months_later = 0, played, 0) AS matches_in_month",
    )
    order_by = [comparable_measure("rating").desc(), "player_id"]
    return add_group_row_number(snapshots, ["snapshot_month"], order_by, "month_rank")


def _explode_players(rated: DataFrame) -> DataFrame:
    exploded = rated.selectExpr("*", "posexplode(players) AS (seat, player_id)")
    return exploded.selectExpr("*", "(seat < 2) = (winner = 1) AS won")
