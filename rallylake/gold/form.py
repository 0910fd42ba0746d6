"""Match result metrics shared by players and teams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallylake.functions.scoring import clamp, snap_to_zero
from rallylake.gold.as_of import (
    AsOf,
    MergeableAggregate,
    count_where,
    mean,
    mean_aggregates,
)

MIN_MATCHES_FOR_CONSISTENCY = 5
MAX_POINT_SHARE_STDDEV = 0.25

RESULT_AGGREGATES = {
    "match_count": count_where(),
    "wins": count_where("won"),
    **mean_aggregates("opponent_rating"),
    **mean_aggregates("expected"),
    "first_match": MergeableAggregate("match_date", "min"),
    "last_match": MergeableAggregate("match_date", "max"),
}

# Array aggregations over point share ``bins`` in ascending order. The first computes the mean and sum of squared
# deviations with Welford's algorithm. The second sums the lowest N shares, where N is the ``quarter`` column.
_MOMENTS_SQL = """aggregate(bins, (0L AS n, 0D AS mean, 0D AS squares), (seen, bin) -> (
    seen.n + bin.matches AS n,
    seen.mean + (bin.point_share - seen.mean) * (bin.matches / (seen.n + bin.matches)) AS mean,
    seen.squares + pow(bin.point_share - seen.mean, 2) * seen.n * (bin.matches / (seen.n + bin.matches)) AS squares
))"""
_WORST_QUARTILE_SUM_SQL = """aggregate(bins, (quarter AS wanted, 0D AS total), (seen, bin) -> (
    greatest(seen.wanted - bin.matches, 0L) AS wanted,
    seen.total + least(seen.wanted, bin.matches) * bin.point_share AS total
)).total"""


def build_result_measures() -> dict[str, Column]:
    """Return the measures derived from :data:`RESULT_AGGREGATES`. The duration includes the first and last match dates."""
    win_rate = F.try_divide("wins", "match_count")
    return {
        "win_rate": win_rate,
        "schedule_strength": mean("opponent_rating"),
        "above_expectation": snap_to_zero(win_rate - F.zeroifnull(mean("expected"))),
        "duration_days": F.datediff("last_match", "first_match") + 1,
    }


def compute_point_share_stats(
    matches_df: DataFrame, entity_col: str, as_of: AsOf
) -> DataFrame:
    """Compute ``match_count``, ``win_rate``, ``share_stddev`` and the ``worst_quartile`` mean share per entity and window.

    Matches are first counted per distinct point share. A share is a ratio of two small point totals, so this
    histogram stays small for any number of matches, and only the histogram is sorted.
    """
    keys = as_of.key(entity_col, "evidence_window")
    count_aggs = {"matches": count_where(), "wins": count_where("won")}
    histogram_df = as_of.window_histograms(
        matches_df, [entity_col], "point_share", **count_aggs
    ).selectExpr(
        *keys,
        *(
            f"aggregate(histogram.{name}, 0L, (total, more) -> total + more) AS {name}"
            for name in count_aggs
        ),
        "filter(histogram, bin -> bin.point_share IS NOT NULL) AS bins",
    )
    return (
        histogram_df.withColumn("moments", F.expr(_MOMENTS_SQL))
        .selectExpr("*", "(moments.n + 3) DIV 4 AS quarter")
        .select(
            *keys,
            F.expr("matches AS match_count"),
            F.expr("try_divide(wins, matches) AS win_rate"),
            snap_to_zero(F.expr("sqrt(try_divide(moments.squares, moments.n))")).alias(
                "share_stddev"
            ),
            F.expr(f"try_divide({_WORST_QUARTILE_SUM_SQL}, quarter) AS worst_quartile"),
        )
    )


def consistency_score(winning: float, steadiness: float, resilience: float) -> Column:
    """Return a weighted score of win rate, point share stability and worst-quartile share from :func:`compute_point_share_stats`."""
    score = (
        winning * F.col("win_rate")
        + steadiness * clamp(1.0 - F.col("share_stddev") / MAX_POINT_SHARE_STDDEV)
        + resilience * clamp("worst_quartile")
    )
    return F.when(F.col("match_count") >= MIN_MATCHES_FOR_CONSISTENCY, score).alias(
        "consistency"
    )
