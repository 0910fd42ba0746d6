"""Entity resolution of match sides to registered teams."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rallylake.functions.calendar import period_contains
from rallylake.gold.as_of import VALIDITY_COLUMNS
from rallylake.operators.id_sets import build_id_set, count_distinct_ids
from rallylake.operators.joins import left_join_all, join_dimension
from rallylake.operators.periods import merge_periods, resolve_owners_by_day
from rallylake.sources.scratch import materialize, create_literal_df

# Confidence score of each resolution method, in order of precedence.
RESOLUTION_METHOD_CONFIDENCE = {
    "DIRECT_VALID_TEAM_ID": 1.0,
    "ACTIVE_MEMBERSHIP_PAIR": 0.9,
    "UNIQUE_HISTORICAL_PAIR": 0.6,
    "AMBIGUOUS": 0.0,
    "UNRESOLVED": 0.0,
}

PAIR_KEY = ["player_one", "player_two"]

# Side result columns needed by the team and player features and confidence scores.
_RESULT_COLUMNS = (
    "match_date",
    "won",
    "point_share",
    "close_games",
    "deciding_game",
    "opponent_rating",
    "expected",
)


def membership_spells(memberships: DataFrame) -> DataFrame:
    """Merge memberships into non-overlapping date ranges per team and player."""
    return merge_periods(
        memberships, ["team_id", "player_id"], "joined_date", "left_date"
    )


def resolve_side_teams(
    lineups: DataFrame,
    matches: DataFrame,
    teams: DataFrame,
    spells: DataFrame,
    versioned: bool = False,
) -> DataFrame:
    """Return the ``resolved_team_id`` and resolution ``method`` for every side of a match that has a date.

    A side's own team id is used if that team existed on the match date. Otherwise the side resolves to the only team
    both players belonged to on that date, falling back to the only team they ever shared. Results are ``attributable``
    to the team if it is active and not ad hoc.

    The set of teams a pair has ever shared changes over time. If ``versioned``, a side that depends on this fallback
    gets one row per version, valid from ``known_from`` (inclusive) to ``known_before`` (exclusive). ``teams`` may then
    have one row per status, and the caller must check the status for its own as-of date.
    """
    if versioned:
        teams = (
            teams.drop(*VALIDITY_COLUMNS)
            .withColumn("team_status", F.lit("ACTIVE"))
            .distinct()
        )
    teams = teams.selectExpr(
        "team_id",
        "formation_date",
        "dissolution_date",
        "team_status <=> 'ACTIVE' AND NOT team_type <=> 'AD_HOC' AS attributable",
    )
    match_dates = matches.filter("match_date IS NOT NULL").select(
        "match_id", "match_date"
    )
    is_direct = F.col("attributable").isNotNull() & period_contains(
        "formation_date", "dissolution_date", "match_date"
    )
    fallback_columns = (
        F.expr(f"if(direct, NULL, {name}) AS {name}")
        for name in ("player_count", *PAIR_KEY)
    )
    dated_sides = (
        join_dimension(
            join_dimension(lineups, match_dates, "match_id", "inner"), teams, "team_id"
        )
        .withColumn("direct", is_direct)
        .select(
            "side_id",
            "match_id",
            "match_date",
            "team_id",
            "direct",
            "attributable",
            *fallback_columns,
        )
    )
    sides = materialize(dated_sides, "dated-sides")

    direct_sides = sides.filter("direct").selectExpr(
        "*", "'DIRECT_VALID_TEAM_ID' AS method", "team_id AS resolved_team_id"
    )
    fallback_sides = _resolve_pairs_to_teams(
        sides.filter("NOT direct").drop("attributable"), spells, teams, versioned
    )
    confidence_cases = " ".join(
        f"WHEN '{method}' THEN {value}D"
        for method, value in RESOLUTION_METHOD_CONFIDENCE.items()
    )
    return direct_sides.unionByName(
        fallback_sides, allowMissingColumns=True
    ).selectExpr(
        "side_id",
        "match_id",
        "method",
        f"CASE method {confidence_cases} END AS confidence",
        "resolved_team_id",
        "attributable IS TRUE AS attributable",
        "match_date",
        *(VALIDITY_COLUMNS if versioned else ()),
    )


def with_resolved_teams(sides: DataFrame, resolved: DataFrame) -> DataFrame:
    """Join each match side's result to its ``resolved_team_id`` and ``attributable`` flag."""
    results = sides.select("side_id", "team_id", *PAIR_KEY, *_RESULT_COLUMNS)
    return results.join(
        resolved.drop("match_id", "method", "confidence", "match_date"), "side_id"
    ).drop("side_id")


def summarize_resolution(resolved: DataFrame) -> DataFrame:
    """Return side and team counts per resolution method, and the percentage of all sides resolved to a team."""
    methods = create_literal_df(
        resolved.sparkSession,
        [(method,) for method in RESOLUTION_METHOD_CONFIDENCE],
        "method string",
    )
    team_id_sets = build_id_set(
        resolved,
        "resolved_team_id",
        ["method"],
        side_count=F.count("*"),
        attributable_sides=F.count_if("attributable"),
        resolved_sides=F.count("resolved_team_id"),
    )
    method_counts = count_distinct_ids(team_id_sets, ["method"], "team_count")
    totals = (
        left_join_all(methods, "method", method_counts)
        .fillna(0)
        .selectExpr(
            "collect_list(struct(method, side_count, attributable_sides, team_count)) AS methods",
            "greatest(sum(side_count), 1) AS sides",
            "sum(resolved_sides) AS resolved",
        )
    )
    return totals.selectExpr("inline(methods)", "sides", "resolved").selectExpr(
        "* EXCEPT (sides, resolved)",
        "100D * side_count / sides AS side_pct",
        "100D * resolved / sides AS resolved_pct",
    )


def _resolve_pairs_to_teams(
    sides: DataFrame, spells: DataFrame, teams: DataFrame, versioned: bool
) -> DataFrame:
    sides = sides.withColumns(
        {name: F.expr(f"if(player_count = 2, {name}, NULL)") for name in PAIR_KEY}
    )
    lookup_keys = sides.filter("player_count = 2").selectExpr(
        *PAIR_KEY, "match_date AS day"
    )
    shared_periods = materialize(
        find_shared_membership_periods(
            lookup_keys.select(*PAIR_KEY).distinct(), spells
        ),
        "pair-spells",
    )

    valid_periods = (
        join_dimension(shared_periods, teams, "team_id", "inner")
        .selectExpr(
            *PAIR_KEY,
            "team_id",
            "greatest(first_day, formation_date) AS first_day",
            "least(last_day, dissolution_date) AS last_day",
        )
        .filter("first_day <= last_day")
    )
    teams_by_date = resolve_owners_by_day(
        valid_periods, lookup_keys, PAIR_KEY, "team_id"
    ).withColumnRenamed("day", "match_date")
    if versioned:
        fallback_teams = join_dimension(
            teams_by_date.filter("owner_count <> 1"),
            _build_pair_team_history(shared_periods),
            PAIR_KEY,
        )
        candidate_teams = teams_by_date.filter("owner_count = 1").unionByName(
            fallback_teams, allowMissingColumns=True
        )
    else:
        historical_teams = shared_periods.groupBy(*PAIR_KEY).agg(
            F.expr("min(team_id) AS first_team"), F.expr("max(team_id) AS last_team")
        )
        candidate_teams = left_join_all(teams_by_date, PAIR_KEY, historical_teams)
    resolved = join_dimension(
        sides, candidate_teams, [*PAIR_KEY, "match_date"]
    ).selectExpr(
        "*",
        """CASE
            WHEN owner_count = 1 THEN 'ACTIVE_MEMBERSHIP_PAIR'
            WHEN first_team = last_team THEN 'UNIQUE_HISTORICAL_PAIR'
            WHEN first_team <> last_team THEN 'AMBIGUOUS'
            ELSE 'UNRESOLVED'
        END AS method""",
        "coalesce(sole_owner, if(first_team = last_team, first_team, NULL)) AS resolved_team_id",
    )
    return join_dimension(
        resolved,
        teams.selectExpr("team_id AS resolved_team_id", "attributable"),
        "resolved_team_id",
    )


def _build_pair_team_history(shared_periods: DataFrame) -> DataFrame:
    """Return, per pair, the validity intervals during which it had shared zero, one or multiple teams to date."""
    start_dates = shared_periods.groupBy(*PAIR_KEY, "team_id").agg(
        F.min("first_day").alias("day")
    )
    row_number = F.row_number().over(
        Window.partitionBy(*PAIR_KEY).orderBy("day", "team_id")
    )
    first_two_teams = (
        start_dates.withColumn("place", row_number)
        .filter("place <= 2")
        .groupBy(*PAIR_KEY)
        .agg(
            F.expr("min(struct(day, team_id)) AS one"),
            F.expr("max(if(place = 2, struct(day, team_id), NULL)) AS two"),
        )
    )
    versions_expr = """stack(3,
        NULL, NULL, NULL, one.day,
        one.team_id, one.team_id, one.day, two.day,
        one.team_id, two.team_id, two.day, NULL
    ) AS (first_team, last_team, known_from, known_before)"""
    return first_two_teams.selectExpr(*PAIR_KEY, versions_expr).filter(
        "(first_team IS NULL) = (last_team IS NULL)"
    )


def find_shared_membership_periods(pairs: DataFrame, spells: DataFrame) -> DataFrame:
    """Return the date ranges during which both players of each pair belonged to the same team.

    The join starts from the player with fewer membership periods and looks up the partner in those teams. This avoids
    a self-join of each team's members, and avoids fan-out on accounts that belong to a very large number of teams.
    """
    spell_counts = spells.groupBy("player_id").count()
    for player_col in PAIR_KEY:
        pairs = join_dimension(
            pairs,
            spell_counts.toDF(player_col, f"{player_col}_spells"),
            player_col,
            "inner",
        )
    keyed_pairs = pairs.selectExpr(
        *PAIR_KEY,
        "if(player_one_spells <= player_two_spells, player_one, player_two) AS player_id",
        "if(player_one_spells <= player_two_spells, player_two, player_one) AS partner_id",
    )
    partner_spells = spells.toDF(
        "team_id", "partner_id", "partner_first_day", "partner_last_day"
    )
    return (
        keyed_pairs.join(spells, "player_id")
        .join(partner_spells, ["team_id", "partner_id"])
        .selectExpr(
            *PAIR_KEY,
            "team_id",
            "greatest(first_day, partner_first_day) AS first_day",
            "least(last_day, partner_last_day) AS last_day",
        )
        .filter("first_day <= last_day")
    )
