"""Data quality checks for the published rating tables, and reconciliation with the federation's source ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylake.concurrency import run_concurrently
from rallylake.functions.scoring import clamp, comparable_measure, snap_to_zero
from rallylake.gold.method import EloConfig
from rallylake.gold.products import PUBLISHABLE_PRODUCTS, read_product
from rallylake.operators.joins import left_join_all, join_dimension, union_all
from rallylake.operators.keys import count_failures
from rallylake.operators.ordering import Previous, with_window_measures
from rallylake.sources.lake import Lake
from rallylake.sources.lineage import Lineage
from rallylake.sources.logs import LogSpec
from rallylake.sources.scratch import materialize, scratch_scope

AUDITED_PRODUCTS = (
    "rating_events",
    "rating_history",
    "current_ratings",
    "rating_reliability",
)
COMPARISON_TABLE = "gold/rating_comparison"
RATING_QUALITY_LOG = LogSpec(
    "rating_quality_results",
    "rule string, evaluated bigint, failed bigint, sample_keys string",
    required=("rule", "evaluated", "failed"),
)

TOLERANCE = 1e-6
LARGE_DIFFERENCE_THRESHOLD = 100

_ARITHMETIC_RULES = ("continues_previous", "applies_delta", "sums_to_zero")


def audit_ratings(
    lake: Lake, run_id: str | None = None, elo_config: EloConfig = EloConfig()
) -> DataFrame:
    """Validate a run's rating tables (the latest by default), then publish and return the per-band comparison.

    All events are checked, including those of players without a source rating. Failure counts per rule are appended
    to :data:`RATING_QUALITY_LOG`.
    """
    events, history, current_ratings, reliability = (
        read_product(lake, PUBLISHABLE_PRODUCTS[name], run_id)
        for name in AUDITED_PRODUCTS
    )
    lineage = Lineage("rating_audit", lake.release)
    with scratch_scope(lake.spark):
        event_checks = materialize(check_events(events, elo_config), "checked-events")
        stack_args = ", ".join(
            f"'{rule}', NOT {rule}" for rule in (*_ARITHMETIC_RULES, "rated_once")
        )
        rule_results = [
            event_checks.selectExpr(
                "match_id AS key",
                f"stack({len(_ARITHMETIC_RULES) + 1}, {stack_args}) AS (rule, failed)",
            ),
            _check_current_ratings(current_ratings, history, elo_config),
        ]
        comparison = compare_with_source(current_ratings, reliability, event_checks)
        return run_concurrently(
            lake.spark,
            lambda: lake.replace(
                COMPARISON_TABLE,
                comparison,
                "Computed against delivered",
                **lineage.properties(),
            ),
            lambda: lake.append_log(
                RATING_QUALITY_LOG,
                count_failures(union_all(rule_results), ["rule"]),
                lineage.run_id,
            ),
        )[0]


def check_events(events: DataFrame, elo_config: EloConfig) -> DataFrame:
    """Return each event's ``match_id``, ``player_id`` and a pass flag per rule. A null result counts as a failure."""
    rating_changes = events.select(
        "match_id", "player_id", "event_number", "pre_rating", "delta", "post_rating"
    )
    with_previous_rating = with_window_measures(
        rating_changes,
        ["player_id"],
        ["event_number"],
        previous=Previous("post_rating"),
    )
    match_totals = rating_changes.groupBy("match_id").agg(
        F.sum("delta").alias("net"), F.count("*").alias("events")
    )
    errors_by_rule = {
        "continues_previous": F.col("pre_rating")
        - F.coalesce("previous", F.lit(elo_config.initial)),
        "applies_delta": F.col("post_rating")
        - clamp(F.expr("pre_rating + delta"), elo_config.floor, elo_config.ceiling),
        "sums_to_zero": F.col("net"),
    }
    return join_dimension(with_previous_rating, match_totals, "match_id").select(
        "match_id",
        "player_id",
        *(
            (F.abs(error) <= TOLERANCE).eqNullSafe(True).alias(rule)
            for rule, error in errors_by_rule.items()
        ),
        F.expr("events <=> 4 AS rated_once"),
    )


def compare_with_source(
    current_ratings: DataFrame, reliability: DataFrame, event_checks: DataFrame
) -> DataFrame:
    """Compare computed and source ratings per reliability band and overall (``ALL``).

    Only players with at least one match and a source rating are included.
    """
    failure_counts = event_checks.groupBy("player_id").agg(
        F.count("*").alias("events"),
        F.expr(f"count_if(NOT ({' AND '.join(_ARITHMETIC_RULES)})) AS faults"),
    )
    comparable_ratings = current_ratings.filter(
        "match_count > 0 AND source_rating IS NOT NULL"
    )
    players = left_join_all(
        comparable_ratings,
        "player_id",
        reliability.select("player_id", "band"),
        failure_counts,
    )
    computed_rating, source_rating, difference = map(
        comparable_measure, ("rating", "source_rating", "source_difference")
    )
    both_have_variance = (F.min(computed_rating) < F.max(computed_rating)) & (
        F.min(source_rating) < F.max(source_rating)
    )
    stddev_product = F.stddev_pop("rating") * F.stddev_pop("source_rating")
    correlation = F.try_divide(F.covar_pop("rating", "source_rating"), stddev_product)
    agg_exprs = [
        F.count("*").alias("player_count"),
        F.when(both_have_variance, snap_to_zero(correlation)).alias("correlation"),
        snap_to_zero(F.avg(F.abs("source_difference"))).alias(
            "mean_absolute_difference"
        ),
        F.count_if(difference >= LARGE_DIFFERENCE_THRESHOLD).alias("above_source"),
        F.count_if(difference <= -LARGE_DIFFERENCE_THRESHOLD).alias("below_source"),
        F.zeroifnull(F.sum("events")).alias("event_count"),
        F.zeroifnull(F.sum("faults")).alias("faulty_events"),
    ]
    return (
        players.groupBy("band")
        .agg(*agg_exprs)
        .union(players.agg(F.lit("ALL"), *agg_exprs))
    )


def _check_current_ratings(
    current_ratings: DataFrame, history: DataFrame, elo_config: EloConfig
) -> DataFrame:
    latest_ratings = history.groupBy("player_id").agg(
        F.max_by("rating", "rating_date").alias("latest")
    )
    abs_error = F.abs(F.col("rating") - F.coalesce("latest", F.lit(elo_config.initial)))
    return left_join_all(current_ratings, "player_id", latest_ratings).select(
        F.col("player_id").alias("key"),
        F.lit("equals_latest_history").alias("rule"),
        (~(abs_error <= TOLERANCE).eqNullSafe(True)).alias("failed"),
    )
