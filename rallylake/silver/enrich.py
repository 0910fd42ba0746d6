"""Enrich entities with columns derived from other rows or other tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallylake.functions.calendar import period_contains
from rallylake.operators.id_sets import build_id_set
from rallylake.operators.joins import join_dimension
from rallylake.operators.ordering import RowNumber, with_window_measures
from rallylake.operators.periods import flag_overlaps, collect_periods
from rallylake.operators.sieve import split_by_candidate_ids
from rallylake.sources.scratch import materialize

COURT_SIDE = "CASE player_position WHEN 1 THEN 'LEFT' WHEN 2 THEN 'RIGHT' END"
WARNING_PENALTY = 5

# Aggregate a team's side numbers in a match into a bitmask: 0 is neither side and 3 is both.
_SIDE_NUMBERS = "bit_or(if(team_number IN (1, 2), team_number, 0)) AS numbers"
_TEAM_DAY = "xxhash64(team_id, match_date) AS _team_day"


def quality_score(warning_count: Column) -> Column:
    """Return 100 minus a fixed penalty per warning, floored at 0."""
    return F.greatest(100 - WARNING_PENALTY * warning_count, F.lit(0))


def with_stated_winner(matches: DataFrame, sides: DataFrame) -> DataFrame:
    """Add ``winner``: the winning team's side number, or null if it is on neither side or on both."""
    side_numbers = (
        sides.groupBy(
            F.col("match_id").alias("id"), F.col("team_id").alias("winning_team_id")
        )
        .agg(F.expr(_SIDE_NUMBERS))
        .filter("numbers IN (1, 2)")
        .withColumnRenamed("numbers", "winner")
    )
    return join_dimension(matches, side_numbers, ["id", "winning_team_id"])


def summarize_sides(matches: DataFrame, sides: DataFrame) -> DataFrame:
    """Return ``side_count``, both team ids, ``winner_present`` and the stated ``winner`` for each match ``id``.

    Match ids must be unique. If several sides share a number, the one with the lowest id is used. Winning teams are
    unioned and aggregated with the sides instead of joined to them, which avoids reshuffling the wide match rows.
    """
    stated_winners = matches.selectExpr(
        "id AS match_id",
        "winning_team_id AS team_id",
        "winning_team_id IS NOT NULL AS won",
    )
    match_teams = (
        sides.unionByName(stated_winners, allowMissingColumns=True)
        .groupBy("match_id", "team_id")
        .agg(
            F.expr("count(id) AS sides"),
            F.expr("any(won) AS won"),
            F.expr(_SIDE_NUMBERS),
            F.expr("min(if(team_number = 1, id, NULL)) AS side_one"),
            F.expr("min(if(team_number = 2, id, NULL)) AS side_two"),
        )
    )
    return match_teams.groupBy(F.col("match_id").alias("id")).agg(
        F.expr("sum(sides) AS side_count"),
        F.expr("min_by(team_id, side_one) AS team_one_id"),
        F.expr("min_by(team_id, side_two) AS team_two_id"),
        F.expr("any(won AND sides > 0) IS TRUE AS winner_present"),
        F.expr("max(if(won AND numbers IN (1, 2), numbers, NULL)) AS winner"),
    )


def with_home_region(players: DataFrame, regions: DataFrame) -> DataFrame:
    """Add ``region_name``, and fill a missing ``country`` from the home region."""
    home_regions = regions.selectExpr(
        "id AS home_region_id", "region_name", "country AS region_country"
    )
    joined_df = join_dimension(players, home_regions, "home_region_id")
    return joined_df.withColumn(
        "country", F.coalesce("country", "region_country")
    ).drop("region_country")


def number_registrations(registrations: DataFrame) -> DataFrame:
    """Add ``registration_number``, numbering each player's registrations by start date."""
    order_by = [F.asc_nulls_first("start_date"), "id"]
    return with_window_measures(
        registrations, ["player_id"], order_by, registration_number=RowNumber()
    )


def flag_club_overlaps(memberships: DataFrame) -> DataFrame:
    return _flag_membership_overlaps(memberships, ["club_id", "player_id"])


def flag_team_overlaps(memberships: DataFrame) -> DataFrame:
    return _flag_membership_overlaps(memberships, ["team_id", "player_id"])


def flag_side_count(sides: DataFrame) -> DataFrame:
    """Add ``side_count_warning``, true when the side's match does not have exactly two sides."""
    invalid_counts = materialize(
        sides.groupBy("match_id").count().filter("count <> 2"), "uneven-matches"
    )
    candidate_df, clean_df = split_by_candidate_ids(
        sides, {"match_id": build_id_set(invalid_counts, "match_id")}
    )
    flagged_df = join_dimension(candidate_df, invalid_counts, "match_id").unionByName(
        clean_df, allowMissingColumns=True
    )
    return flagged_df.withColumn("side_count_warning", F.col("count").isNotNull()).drop(
        "count"
    )


def check_lineups(slots: DataFrame, memberships: DataFrame) -> DataFrame:
    """Count a player's duplicate slots per side and per match, and check the match date against their team history.

    ``history_warning`` means that the player has membership periods for the team, but none covers the match date.
    """
    match_keys = ["match_id", "player_id"]
    side_keys = ["side_id", "player_id"]
    match_duplicates = (
        slots.groupBy(*match_keys)
        .agg(F.count("*").alias("_slots_in_match"))
        .filter("_slots_in_match > 1")
    )
    match_duplicates = materialize(match_duplicates, "repeated-players")

    # A side belongs to one match, so per-side counts only need the slots of matches with a duplicate player.
    candidate_df, clean_df = split_by_candidate_ids(
        slots, {"match_id": build_id_set(match_duplicates, "match_id")}
    )
    side_duplicates = (
        candidate_df.groupBy(*side_keys)
        .agg(F.count("*").alias("_slots_on_side"))
        .filter("_slots_on_side > 1")
    )
    candidate_df = materialize(
        join_dimension(
            join_dimension(candidate_df, match_duplicates, match_keys),
            side_duplicates,
            side_keys,
        ),
        "doubtful-slots",
    )
    counted_df = candidate_df.unionByName(
        clean_df, allowMissingColumns=True
    ).selectExpr("*", _TEAM_DAY)

    unverified_df, covered_df = split_by_candidate_ids(
        counted_df, {"_team_day": _team_days_outside_membership(slots, memberships)}
    )
    # Use a shuffle hash join, with the periods as the build side, to avoid sorting the full rows.
    history = collect_periods(
        memberships, ["team_id", "player_id"], "joined_date", "left_date"
    ).hint("shuffle_hash")
    is_member = F.exists(
        "periods",
        lambda period: period_contains(period["start"], period["end"], "match_date"),
    )
    checked_df = join_dimension(
        unverified_df, history, ["team_id", "player_id"]
    ).withColumn("history_warning", is_member.eqNullSafe(False))
    return (
        checked_df.drop("periods")
        .unionByName(covered_df.withColumn("history_warning", F.lit(False)))
        .select(*slots.columns, "_slots_on_side", "_slots_in_match", "history_warning")
        .withColumn(
            "quality_score", quality_score(F.col("history_warning").cast("int"))
        )
    )


def _team_days_outside_membership(
    slots: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Return the set of ``_team_day`` values on which a team played outside at least one of its membership periods."""
    common_periods = memberships.groupBy("team_id").agg(
        F.max("joined_date").alias("start"), F.min("left_date").alias("end")
    )
    team_days = join_dimension(
        slots.select("team_id", "match_date"),
        common_periods.hint("shuffle_hash"),
        "team_id",
        "inner",
    )
    return build_id_set(
        team_days.filter(~period_contains("start", "end", "match_date")).selectExpr(
            _TEAM_DAY
        ),
        "_team_day",
    )


def _flag_membership_overlaps(
    memberships: DataFrame, group_keys: list[str]
) -> DataFrame:
    """Flag overlapping periods within each group. Single-period groups cannot overlap, so they skip the sort."""
    df = memberships.withColumn("_group", F.xxhash64(*group_keys))
    candidate_df, single_period_df = split_by_candidate_ids(
        df,
        {
            "_group": build_id_set(
                df.groupBy("_group").count().filter("count > 1"), "_group"
            )
        },
    )
    flagged_df = flag_overlaps(
        candidate_df.drop("_group"), group_keys, "joined_date", "left_date", "id"
    )
    no_overlap_flags = dict.fromkeys(
        ("overlaps_previous", "overlaps_earlier"), F.lit(False)
    )
    return flagged_df.unionByName(
        single_period_df.drop("_group").withColumns(no_overlap_flags)
    )
