"""Confidence scores, out of 100, for the completeness and reliability of each player's and team's data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallylake.functions.calendar import period_contains
from rallylake.functions.scoring import assign_band, round_score, concat_matching_labels
from rallylake.gold.as_of import (
    RECENT_WINDOW,
    WINDOWS,
    AsOf,
    MergeableAggregate,
    count_where,
)
from rallylake.operators.joins import left_join_all

CONFIDENCE_BANDS = {"HIGH": 85, "MODERATE": 70, "LOW": 50}

# SQL expressions for the points that each kind of evidence contributes to the score.
PLAYER_POINTS = {
    "identity": "9 * identity",
    "registration": "if(registered, 15D, 7.5D)",
    "match structure": "if(match_count > 0, 27, 6)",
    "game scores": "10 * scored_share",
    "volume": "least(2 * match_count, 10)",
    "recency": "if(recently_active, 8, 0)",
    "team resolution": "7 * resolved_share",
    "source completeness": "1.25D * (identity + 1 + int(latest_confidence IS NOT NULL))",
}
TEAM_POINTS = {
    "identity": "7.25D * identity + 1.25D * int(team_status IS NOT NULL)",
    "roster": "CASE WHEN member_count = 2 THEN if(has_overlap, 9, 15) WHEN member_count > 0 THEN 6 ELSE 0 END",
    "match structure": "if(own_sides > 0, 12, 0)",
    "game scores": "10 * scored_share",
    "ratings": "15 * rated_share",
    "volume": "least(2 * match_count, 10)",
    "recency": "if(recently_active, 8, 0)",
    "team resolution": "7 * resolved_share",
}

_MOSTLY_UNRESOLVED_CONDITION = {
    "most sides lack a resolved team": "match_count > 0 AND resolved_share < 0.5"
}
_LOW_EVIDENCE_CONDITIONS = {
    "no matches": "match_count = 0",
    "few matches": "match_count BETWEEN 1 AND 4",
    "no recent matches": "match_count > 0 AND NOT recently_active",
}


def player_confidence(
    players: DataFrame,
    sides: DataFrame,
    registrations: DataFrame,
    trends: DataFrame,
    as_of: AsOf,
    release_date: Column,
) -> DataFrame:
    """Score each player. The band is CRITICAL if identity fields are missing or most sides are unresolved."""
    keys = as_of.key("player_id")
    evidence_df = as_of.totals(
        sides.selectExpr("*", "explode(array(player_one, player_two)) AS player_id"),
        "match_date",
        ["player_id"],
        match_count=count_where(),
        scored=count_where("point_share IS NOT NULL"),
        resolved=count_where("resolved_team_id IS NOT NULL"),
        last_match=MergeableAggregate("match_date", "max"),
    ).withColumns(
        {
            "scored_share": F.expr("scored / match_count"),
            "resolved_share": F.expr("resolved / match_count"),
            "recently_active": as_of.age("last_match") <= WINDOWS[RECENT_WINDOW],
        }
    )
    registration_status_df = (
        as_of.each(registrations, "start_date")
        .groupBy(*keys)
        .agg(
            F.bool_or(period_contains("start_date", "end_date", release_date)).alias(
                "registered"
            )
        )
    )
    identity_df = as_of.each(players).selectExpr(
        *keys, "int(name IS NOT NULL) + int(country IS NOT NULL) AS identity"
    )
    facts_df = (
        left_join_all(identity_df, keys, evidence_df, registration_status_df)
        .fillna(0)
        .fillna(False)
    )
    return _score_confidence(
        left_join_all(facts_df, keys, trends.select(*keys, "latest_confidence")),
        keys,
        PLAYER_POINTS,
        critical={
            "name or country is missing": "identity < 2",
            **_MOSTLY_UNRESOLVED_CONDITION,
        },
        minor={
            "no current registration": "NOT registered",
            "no assessment confidence": "latest_confidence IS NULL",
            **_LOW_EVIDENCE_CONDITIONS,
        },
    )


def team_confidence(
    teams: DataFrame,
    sides: DataFrame,
    memberships: DataFrame,
    team_evidence: DataFrame,
    as_of: AsOf,
    release_date: Column,
) -> DataFrame:
    """Score each team. Missing identity fields, an empty roster or mostly unresolved sides make the band CRITICAL."""
    keys = as_of.key("team_id")
    count_aggs = {
        "scored": count_where("point_share IS NOT NULL"),
        "rated": count_where("expected IS NOT NULL"),
        "resolved": count_where("resolved_team_id = team_id"),
    }
    evidence_df = as_of.totals(
        sides, "match_date", ["team_id"], own_sides=count_where(), **count_aggs
    ).withColumns(
        {f"{name}_share": F.expr(f"{name} / own_sides") for name in count_aggs}
    )
    current_member_id = F.when(
        period_contains("joined_date", "left_date", release_date), F.col("player_id")
    )
    rosters_df = (
        as_of.each(memberships, "joined_date")
        .groupBy(*keys)
        .agg(
            F.count_distinct(current_member_id).alias("member_count"),
            F.bool_or("overlaps_previous").alias("has_overlap"),
        )
    )
    identity_df = as_of.each(teams).selectExpr(
        *keys,
        "team_status",
        "int(category IS NOT NULL) + int(country IS NOT NULL) + int(team_status IS NOT NULL) AS identity",
    )
    activity_df = team_evidence.select(*keys, "match_count", "recently_active")
    return _score_confidence(
        left_join_all(identity_df, keys, evidence_df, rosters_df, activity_df)
        .fillna(0)
        .fillna(False),
        keys,
        TEAM_POINTS,
        critical={
            "category, country or status is missing": "identity < 3",
            "no current members": "member_count = 0",
            **_MOSTLY_UNRESOLVED_CONDITION,
        },
        minor={
            "the roster is not a pair": "member_count NOT IN (0, 2)",
            "memberships overlap": "has_overlap",
            **_LOW_EVIDENCE_CONDITIONS,
        },
    )


def _score_confidence(
    facts_df: DataFrame,
    keys: Sequence[str],
    point_exprs: Mapping[str, str],
    critical: Mapping[str, str],
    minor: Mapping[str, str],
) -> DataFrame:
    """Sum the points, assign a band, and list the ``critical`` and ``minor`` issues whose SQL condition is true."""
    issue_labels = concat_matching_labels(
        {
            label: F.expr(condition)
            for label, condition in {**critical, **minor}.items()
        },
        "; ",
    )
    scored_df = facts_df.withColumns(
        {
            "score": F.expr(" + ".join(f"({term})" for term in point_exprs.values())),
            "critical_issues": F.expr(
                " + ".join(f"int({condition})" for condition in critical.values())
            ),
        }
    )
    score_band = assign_band(round_score("score"), CONFIDENCE_BANDS, "CRITICAL")
    return scored_df.select(
        *keys,
        "score",
        "critical_issues",
        F.when(F.col("critical_issues") > 0, "CRITICAL")
        .otherwise(score_band)
        .alias("band"),
        F.coalesce(F.nullif(issue_labels, F.lit("")), F.lit("none")).alias(
            "limitations"
        ),
    )
