"""Check that a raw release has enough players, teams and history for downstream analyses.

These rules run on the raw delivery: duplicates are counted, and values are normalised but synonyms are not resolved.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylake.certification.thresholds import Thresholds
from rallylake.operators.joins import left_join_all, join_dimension, union_all
from rallylake.sources.catalog import (
    ASSESSMENTS,
    PLAYERS,
    SIDES,
    SLOTS,
    TEAM_MEMBERSHIPS,
    TEAMS,
)
from rallylake.sources.release import RawRelease

# Target cohorts for team selection, using the raw source values.
TARGET_COUNTRIES = ("USA", "CAN")
TARGET_DIVISIONS = ("MENS_DOUBLES", "WOMENS_DOUBLES", "MIXED_DOUBLES")


class Criterion(NamedTuple):
    """A check that compares the SQL aggregate ``observed`` to ``threshold`` using the operator ``relation``.

    A null aggregate is treated as 0.
    """

    rule: str
    pillar: str
    observed: str
    relation: str
    threshold: float


def get_complete_teams(raw: RawRelease) -> DataFrame:
    """Return team ids with exactly two distinct members across all history, and their count of match ``sides``."""
    member_counts_df = (
        raw.rows(TEAM_MEMBERSHIPS)
        .groupBy("team_id")
        .agg(F.count_distinct("player_id").alias("members"))
    )
    side_counts_df = raw.rows(SIDES).groupBy("team_id").agg(F.count("*").alias("sides"))
    complete_df = member_counts_df.filter("members = 2 AND team_id IS NOT NULL")
    return left_join_all(complete_df, "team_id", side_counts_df).selectExpr(
        "team_id", "coalesce(sides, 0) AS sides"
    )


def get_active_teams(raw: RawRelease) -> DataFrame:
    """Return active team ids per cohort with their count of ``records``. ``sides`` is null for incomplete teams."""
    active_df = raw.tidied(TEAMS).filter("team_status = 'ACTIVE' AND id IS NOT NULL")
    grouped_teams = active_df.groupBy(
        F.col("id").alias("team_id"), "country_code", "team_division"
    )
    return join_dimension(
        grouped_teams.agg(F.count("*").alias("records")),
        get_complete_teams(raw),
        "team_id",
    )


def compute_candidate_team_depth(
    raw: RawRelease, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Count active, viable (complete) and candidate (complete, with enough matches) teams per country and division."""
    raw.open(TEAMS, TEAM_MEMBERSHIPS, SIDES)
    cohort_columns = ["country_code", "team_division"]
    return (
        get_active_teams(raw)
        .dropna(subset=cohort_columns)
        .groupBy(*cohort_columns)
        .agg(
            F.expr("count(*) AS active_teams"),
            F.expr("sum(if(sides IS NOT NULL, records, 0)) AS viable_teams"),
            F.expr(
                f"sum(if(sides >= {thresholds.min_team_matches}, records, 0)) AS candidate_teams"
            ),
        )
        .withColumn(
            "is_target",
            F.expr(
                f"country_code IN {TARGET_COUNTRIES} AND team_division IN {TARGET_DIVISIONS}"
            ),
        )
    )


def check_population(
    raw: RawRelease, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Evaluate seven rules on active players, team depth, match history and rating coverage."""
    raw.open(PLAYERS, SLOTS, ASSESSMENTS)
    players_df = raw.tidied(PLAYERS)
    participants_df = (
        raw.rows(SLOTS).selectExpr("player_id", "true AS plays").distinct()
    )
    active_players_df = (
        players_df.filter("player_status = 'ACTIVE'").groupBy("player_id").count()
    )
    side_counts_df = (
        raw.rows(SIDES).filter("team_id IS NOT NULL").groupBy("team_id").count()
    )

    def min_rate_criterion(
        rule: str, pillar: str, condition: str, threshold: float
    ) -> Criterion:
        return Criterion(rule, pillar, f"avg(double({condition}))", ">=", threshold)

    idle_rate_sql = "sum(if(plays, 0, count)) / sum(count)"
    eligible_teams_sql = f"count_if(count >= {thresholds.min_team_matches})"
    return union_all(
        [
            _evaluate_criteria(
                players_df,
                min_rate_criterion(
                    "active_rate",
                    "POPULATION",
                    "player_status <=> 'ACTIVE'",
                    thresholds.min_active_rate,
                ),
                min_rate_criterion(
                    "rating_coverage",
                    "RATINGS",
                    "rating IS NOT NULL",
                    thresholds.min_rating_coverage,
                ),
                min_rate_criterion(
                    "confidence_coverage",
                    "RATINGS",
                    "confidence_score IS NOT NULL",
                    thresholds.min_confidence_coverage,
                ),
            ),
            _evaluate_criteria(
                compute_candidate_team_depth(raw, thresholds),
                _min_cohort_size_criterion(
                    "team_depth", "TEAMS", "viable_teams", thresholds.min_viable_teams
                ),
            ),
            _evaluate_criteria(
                left_join_all(active_players_df, "player_id", participants_df),
                Criterion(
                    "idle_rate",
                    "COMPETITION",
                    idle_rate_sql,
                    "<=",
                    thresholds.max_idle_rate,
                ),
            ),
            _evaluate_criteria(
                side_counts_df,
                Criterion("team_evidence", "COMPETITION", eligible_teams_sql, ">=", 1),
            ),
            _check_assessment_depth(raw, thresholds, "assessment_history", "RATINGS"),
        ]
    )


def check_pathway(raw: RawRelease, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Evaluate six rules on whether there is enough data for rankings, selections, tournaments and trend analyses."""
    raw.open(PLAYERS, ASSESSMENTS)
    players_per_country_df = (
        raw.tidied(PLAYERS)
        .filter(f"country_code IN {TARGET_COUNTRIES} AND rating IS NOT NULL")
        .groupBy("country_code")
        .agg(
            F.count("*").alias("rated"), F.count("confidence_score").alias("selectable")
        )
    )
    country_count = len(TARGET_COUNTRIES)
    cohort_count = len(TARGET_COUNTRIES) * len(TARGET_DIVISIONS)

    def depth_criterion(
        rule: str, size_column: str, min_size: int, expected_cohorts: int
    ) -> Criterion:
        if thresholds.require_every_cohort:
            return Criterion(
                rule,
                "PATHWAY",
                f"{expected_cohorts} - count_if({size_column} >= {min_size})",
                "<=",
                0,
            )
        return _min_cohort_size_criterion(rule, "PATHWAY", size_column, min_size)

    return union_all(
        [
            _evaluate_criteria(
                players_per_country_df,
                depth_criterion(
                    "ranking", "rated", thresholds.min_ranked_players, country_count
                ),
                depth_criterion(
                    "player_selection",
                    "selectable",
                    thresholds.min_selectable_players,
                    country_count,
                ),
            ),
            _evaluate_criteria(
                compute_candidate_team_depth(raw, thresholds).filter("is_target"),
                depth_criterion(
                    "team_selection",
                    "candidate_teams",
                    thresholds.min_candidate_teams,
                    cohort_count,
                ),
                depth_criterion(
                    "tournament",
                    "active_teams",
                    thresholds.min_candidate_teams,
                    cohort_count,
                ),
            ),
            _evaluate_criteria(
                get_complete_teams(raw),
                Criterion(
                    "partnership",
                    "PATHWAY",
                    "count_if(sides >= 2)",
                    ">=",
                    thresholds.min_repeat_partnerships,
                ),
            ),
            _check_assessment_depth(raw, thresholds, "development", "PATHWAY"),
        ]
    )


def _check_assessment_depth(
    raw: RawRelease, thresholds: Thresholds, rule: str, pillar: str
) -> DataFrame:
    counts_df = (
        raw.rows(ASSESSMENTS)
        .filter("player_id IS NOT NULL")
        .groupBy("player_id")
        .count()
    )
    assessed_sql = f"count_if(count >= {thresholds.min_assessments})"
    return _evaluate_criteria(
        counts_df,
        Criterion(rule, pillar, assessed_sql, ">=", thresholds.min_assessed_players),
    )


def _min_cohort_size_criterion(
    rule: str, pillar: str, size_column: str, min_size: int
) -> Criterion:
    """Require every cohort to reach ``min_size``. Empty cohorts are treated as absent rather than undersized."""
    return Criterion(
        rule,
        pillar,
        f"count_if({size_column} > 0 AND {size_column} < {min_size})",
        "<=",
        0,
    )


def _evaluate_criteria(df: DataFrame, *criteria: Criterion) -> DataFrame:
    """Evaluate all criteria in a single aggregation and return one row per criterion."""
    observed_df = df.selectExpr(
        *(
            f"double(coalesce({criterion.observed}, 0)) AS {criterion.rule}"
            for criterion in criteria
        )
    )
    stack_args = ", ".join(
        f"'{rule}', '{pillar}', {rule}, {threshold}D, if({rule} {operator} {threshold}D, 'PASS', 'FAIL')"
        for rule, pillar, _, operator, threshold in criteria
    )
    return observed_df.selectExpr(
        f"stack({len(criteria)}, {stack_args}) AS (rule, pillar, observed, threshold, status)"
    )
