"""Cross-entity data quality checks on clean tables. They report failures and never modify rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylake.functions.scoring import percent
from rallylake.operators.id_sets import flag_members, build_id_set, materialize_id_set
from rallylake.operators.joins import left_join_all, join_dimension, union_all
from rallylake.operators.keys import count_failures
from rallylake.silver.enrich import summarize_sides
from rallylake.silver.views import current_memberships
from rallylake.sources.logs import LogSpec
from rallylake.sources.release import CleanRelease
from rallylake.sources.scratch import create_literal_df

CROSS_CHECK_RESULTS = LogSpec(
    "cross_checks",
    "rule string, severity string, evaluated bigint, failed bigint, failure_pct double, sample_keys string",
    required=("rule", "severity", "evaluated", "failed"),
)

ROSTER_SEVERITIES = {
    "roster_size": "WARNING",
    "roster_players": "ERROR",
    "shared_pair": "WARNING",
    "unknown_member": "ERROR",
    "unknown_participant": "ERROR",
}
COMPETITION_SEVERITIES = {
    "side_count": "WARNING",
    "no_games": "WARNING",
    "winner_absent": "ERROR",
    "slot_count": "WARNING",
    "unknown_team": "ERROR",
    "winner_games": "ERROR",
}


def active_rosters(release: CleanRelease) -> DataFrame:
    """Return active teams with counts of current ``memberships`` and ``players``, and the min and max player id."""
    rosters = (
        current_memberships(release)
        .groupBy(F.col("team_id").alias("id"))
        .agg(
            F.count("*").alias("memberships"),
            F.count_distinct("player_id").alias("players"),
            F.min("player_id").alias("player_one"),
            F.max("player_id").alias("player_two"),
        )
    )
    active_teams = release.table("teams").filter("team_status = 'ACTIVE'")
    return left_join_all(
        active_teams.select("id", "country", "category"), "id", rosters
    )


def run_roster_checks(release: CleanRelease) -> DataFrame:
    """Check that each active team has a unique current pair, and that members and participants are known players."""
    players, memberships, slots = release.tables(
        "players", "team_memberships", "match_players"
    )
    pair_keys = ["player_one", "player_two"]
    rosters = active_rosters(release)
    shared_pairs = (
        rosters.filter("players = 2")
        .groupBy(*pair_keys)
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    player_ids = materialize_id_set(build_id_set(players, "player_id"), "known-players")
    return summarize_checks(
        ROSTER_SEVERITIES,
        evaluate_checks(
            join_dimension(rosters, shared_pairs, pair_keys),
            roster_size="memberships IS DISTINCT FROM 2",
            roster_players="players IS DISTINCT FROM 2",
            shared_pair="players = 2 AND holders > 1",
        ),
        evaluate_checks(
            flag_members(memberships, "player_id", player_ids, "known"),
            unknown_member="NOT known",
        ),
        evaluate_checks(
            flag_members(slots, "player_id", player_ids, "known"),
            unknown_participant="NOT known",
        ),
    )


def competition_checks(release: CleanRelease) -> DataFrame:
    """Check that matches have their sides, players and games, and that the stated winner is consistent with them."""
    matches, sides, slots, games, teams = release.tables(
        "matches", "match_sides", "match_players", "match_games", "teams"
    )
    game_winners = (
        games.groupBy("match_id", "winning_team_number")
        .count()
        .groupBy(F.col("match_id").alias("id"))
        .agg(
            F.expr(
                "min(struct(winning_team_number IS NULL, -count, winning_team_number)) AS most_games"
            )
        )
    )
    match_summaries = left_join_all(
        matches, "id", summarize_sides(matches, sides), game_winners
    )
    slot_counts = left_join_all(
        sides.select("id", "team_id"),
        "id",
        slots.groupBy(F.col("side_id").alias("id")).count(),
    )
    return summarize_checks(
        COMPETITION_SEVERITIES,
        evaluate_checks(
            match_summaries,
            only="winning_team_id IS NOT NULL OR rule = 'winner_games'",
            side_count="side_count <> 2",
            no_games="most_games IS NULL",
            winner_absent="NOT winner_present",
            winner_games="winner <> most_games.winning_team_number",
        ),
        evaluate_checks(
            join_dimension(
                slot_counts,
                teams.selectExpr("id AS team_id", "true AS known"),
                "team_id",
            ),
            slot_count="count IS DISTINCT FROM 2",
            unknown_team="team_id IS NOT NULL AND known IS NULL",
        ),
    )


def summarize_rejects(
    rejects: DataFrame, source_counts: DataFrame, group_by: Sequence[str] = ("verdict",)
) -> DataFrame:
    """Return failure counts, rates and sample keys per ``job`` and ``group_by``, given each job's source row count."""
    failure_counts = count_failures(
        rejects.withColumn("failed", F.lit(True)), ["job", *group_by]
    )
    return failure_counts.join(source_counts, "job").select(
        "job",
        *group_by,
        F.col("failed").alias("failed_rows"),
        percent("failed", "source_rows").alias("failure_pct"),
        "sample_keys",
    )


def evaluate_checks(
    df: DataFrame, only: str = "true", **failure_predicates: str
) -> DataFrame:
    """Evaluate all of a table's rules in a single pass, returning one row per input row and rule."""
    stack_args = ", ".join(
        f"'{rule}', {predicate}" for rule, predicate in failure_predicates.items()
    )
    evaluated_df = df.selectExpr(
        "*", f"stack({len(failure_predicates)}, {stack_args}) AS (rule, failed)"
    )
    return evaluated_df.filter(only).selectExpr("rule", "id AS key", "failed")


def summarize_checks(
    severities: Mapping[str, str], *check_results: DataFrame
) -> DataFrame:
    """Return one row per rule, including unevaluated rules, with its counts and the smallest failing ids."""
    rules = create_literal_df(
        check_results[0].sparkSession,
        severities.items(),
        "rule string, severity string",
    )
    failure_counts = left_join_all(
        rules, "rule", count_failures(union_all(check_results), ["rule"])
    )
    return failure_counts.fillna(
        {"evaluated": 0, "failed": 0, "sample_keys": ""}
    ).select(
        "rule",
        "severity",
        "evaluated",
        "failed",
        percent("failed", "evaluated").alias("failure_pct"),
        "sample_keys",
    )
