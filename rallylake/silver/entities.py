"""Conform specs for the thirteen entities, in dependency order (parents before children)."""

from __future__ import annotations

from rallylake.operators.rules import (
    INVALID_CODE,
    INVALID_DATE,
    INVALID_DATE_RANGE,
    BAD_NUMBER,
    MISSING_VALUE,
    OUT_OF_RANGE,
    Rule,
)
from rallylake.silver import enrich
from rallylake.silver.spec import (
    FOREIGN_KEY_RULE,
    ConformSpec,
    ParentReference,
    TransformStep,
    build_parse_rules,
    unreadable,
)
from rallylake.sources import catalog

CLOSE_GAME_MARGIN = 2
SHARE_TOLERANCE = 0.0001

WINNER_SCORE_RULE = Rule(
    "GAME_SCORE_WINNER_MISMATCH",
    "winning_team_number",
    "if(winning_team_number = 1, team_one_score <= team_two_score, team_two_score <= team_one_score)",
    "names a side that did not score more",
)

_VALID_POSITION_RULE = Rule(
    INVALID_CODE, "player_position", "player_position NOT IN (1, 2)"
)
_PLAYER_PARENT = ParentReference("players", "player_id")
_TEAM_PARENT = ParentReference("teams", "team_id")
_OPTIONAL_BATCH_PARENT = ParentReference("batches", "batch_id", required=False)
_REGION_COUNTRY = ("country AS _region_country",)
_TOTAL_POINTS = "bigint(team_one_score) + team_two_score"


def _covers_release_date(start: str, end: str) -> str:
    return f"(({start} IS NULL OR {start} <= _release_date) AND ({end} IS NULL OR {end} >= _release_date)) IS TRUE"


def _not_null_rule(column: str) -> Rule:
    return Rule(MISSING_VALUE, column, f"{column} IS NULL")


def _range_rule(column: str, constraint: str) -> Rule:
    return Rule(
        OUT_OF_RANGE,
        column,
        f"NOT ({column} {constraint})",
        f"is not {constraint.lower()}",
    )


def _required_range_rules(column: str, constraint: str) -> tuple[Rule, Rule]:
    return _not_null_rule(column), _range_rule(column, constraint)


def _date_order_rule(start: str, end: str) -> Rule:
    return Rule(INVALID_DATE_RANGE, end, f"{end} < {start}", f"is before {start}")


def _not_after_release_rule(column: str) -> Rule:
    return Rule(
        INVALID_DATE_RANGE,
        column,
        f"{column} > _release_date",
        "is after the release date",
    )


_MEMBERSHIP_PERIOD_RULES = (
    *build_parse_rules(
        INVALID_DATE, catalog.TEAM_MEMBERSHIPS, "joined_date", "left_date"
    ),
    _date_order_rule("joined_date", "left_date"),
)

BATCHES = ConformSpec(
    "batches",
    surrogate_key="batch_sk",
    rules=(
        *build_parse_rules(INVALID_DATE, catalog.BATCHES, "batch_month"),
        _range_rule("batch_sequence", ">= 0"),
    ),
    derived={"batch_year": "year(batch_date)", "batch_quarter": "quarter(batch_date)"},
    headline=(
        "batch_date",
        "batch_year",
        "batch_quarter",
        "batch_sequence",
        "batch_type",
        "batch_status",
    ),
)

REGIONS = ConformSpec(
    "regions",
    surrogate_key="region_sk",
    rules=(
        _not_null_rule("region_name"),
        Rule(INVALID_CODE, "country_code", "country IS NULL"),
    ),
    name_column="region_name",
    headline=("region_sk", "region_name", "province_state", "country"),
)

PLAYERS = ConformSpec(
    "players",
    surrogate_key="player_sk",
    parents=(
        ParentReference(
            "regions", "home_region_id", required=False, carry=_REGION_COUNTRY
        ),
    ),
    dated=True,
    rules=(
        *build_parse_rules(INVALID_DATE, catalog.PLAYERS, "birth_date"),
        _not_after_release_rule("birth_date"),
        FOREIGN_KEY_RULE,
        *build_parse_rules(INVALID_CODE, catalog.PLAYERS, "gender", "dominant_hand"),
        Rule(
            INVALID_CODE,
            "country_code",
            f"home_region_id IS NULL AND {unreadable(catalog.PLAYERS, 'country_code')}",
        ),
        *build_parse_rules(BAD_NUMBER, catalog.PLAYERS, "rating"),
    ),
    derived={
        "country": "coalesce(country, _region_country)",
        "active": "player_status = 'ACTIVE'",
        # As yyyyMMdd integers, dates differ by 10000 per completed year. This also handles 29 February birthdays.
        "age_years": "int((int(date_format(_release_date, 'yMMdd')) - int(date_format(birth_date, 'yMMdd'))) / 10000)",
        "age_group": """CASE
            WHEN age_years < 18 THEN 'UNDER_18'
            WHEN age_years < 35 THEN 'AGE_18_34'
            WHEN age_years < 50 THEN 'AGE_35_49'
            WHEN age_years < 65 THEN 'AGE_50_64'
            WHEN age_years >= 65 THEN 'AGE_65_PLUS'
        END""",
    },
    headline=(
        "name",
        "country",
        "gender",
        "dominant_hand",
        "rating",
        "active",
        "age_years",
        "age_group",
    ),
)

REGISTRATIONS = ConformSpec(
    "registrations",
    surrogate_key="registration_sk",
    parents=(_PLAYER_PARENT, _OPTIONAL_BATCH_PARENT),
    dated=True,
    rules=(
        FOREIGN_KEY_RULE,
        *build_parse_rules(
            INVALID_DATE,
            catalog.REGISTRATIONS,
            "registration_month",
            "effective_end_date",
        ),
        Rule(
            INVALID_DATE_RANGE,
            "effective_end_date",
            "end_date < start_date",
            "is before registration_month",
        ),
    ),
    derived={
        "status": "if(end_date < _release_date, 'INACTIVE', 'ACTIVE')",
        "is_current": _covers_release_date("start_date", "end_date"),
        "duration_days": "datediff(_release_date, start_date)",
    },
    finish=TransformStep(enrich.number_registrations),
    headline=(
        "player_id",
        "start_date",
        "end_date",
        "status",
        "is_current",
        "duration_days",
        "registration_number",
    ),
)

ASSESSMENTS = ConformSpec(
    "assessments",
    surrogate_key="assessment_sk",
    parents=(_PLAYER_PARENT, _OPTIONAL_BATCH_PARENT),
    dated=True,
    rules=(
        FOREIGN_KEY_RULE,
        *build_parse_rules(INVALID_DATE, catalog.ASSESSMENTS, "assessment_date"),
        _not_after_release_rule("assessment_date"),
        *build_parse_rules(
            BAD_NUMBER, catalog.ASSESSMENTS, "assessment_value", "confidence_score"
        ),
    ),
    headline=(
        "player_id",
        "batch_id",
        "assessment_date",
        "assessment_type",
        "assessment_value",
        "confidence_score",
    ),
)

CLUBS = ConformSpec(
    "clubs",
    surrogate_key="club_sk",
    parents=(ParentReference("regions", "region_id", carry=_REGION_COUNTRY),),
    rules=(
        _not_null_rule("club_name"),
        FOREIGN_KEY_RULE,
        *build_parse_rules(INVALID_CODE, catalog.CLUBS, "country_code"),
        *build_parse_rules(INVALID_DATE, catalog.CLUBS, "open_date", "close_date"),
        _date_order_rule("open_date", "close_date"),
    ),
    name_column="club_name",
    derived={"country": "coalesce(country, _region_country)"},
    headline=("club_name", "region_id", "country", "open_date", "close_date"),
)

CLUB_MEMBERSHIPS = ConformSpec(
    "club_memberships",
    surrogate_key="club_membership_sk",
    parents=(_PLAYER_PARENT, ParentReference("clubs", "club_id")),
    dated=True,
    rules=(FOREIGN_KEY_RULE, *_MEMBERSHIP_PERIOD_RULES),
    derived={
        "duration_days": "datediff(coalesce(left_date, _release_date), joined_date)",
        "is_current": _covers_release_date("joined_date", "left_date"),
    },
    finish=TransformStep(enrich.flag_club_overlaps),
    warning="overlaps_previous",
    headline=(
        "club_id",
        "player_id",
        "duration_days",
        "is_current",
        "overlaps_previous",
    ),
)

TEAMS = ConformSpec(
    "teams",
    surrogate_key="team_sk",
    dated=True,
    rules=(
        Rule(
            INVALID_CODE,
            "team_division",
            "coalesce(source.team_division, source.team_type) IS NOT NULL AND category IS NULL",
            "gives no category",
        ),
        *build_parse_rules(
            INVALID_CODE, catalog.TEAMS, "team_type", "team_status", "country_code"
        ),
        *build_parse_rules(
            INVALID_DATE, catalog.TEAMS, "formation_date", "dissolution_date"
        ),
        _date_order_rule("formation_date", "dissolution_date"),
    ),
    derived={
        "identity_type": "if(team_type IN ('COMPETITIVE', 'AD_HOC'), team_type, NULL)",
        "active": "team_status = 'ACTIVE'",
        "age_days": "datediff(_release_date, formation_date)",
    },
    headline=(
        "category",
        "identity_type",
        "country",
        "team_status",
        "active",
        "age_days",
    ),
)

TEAM_MEMBERSHIPS = ConformSpec(
    "team_memberships",
    surrogate_key="team_membership_sk",
    parents=(_PLAYER_PARENT, _TEAM_PARENT),
    dated=True,
    rules=(FOREIGN_KEY_RULE, *_MEMBERSHIP_PERIOD_RULES, _VALID_POSITION_RULE),
    derived={
        "court_side": enrich.COURT_SIDE,
        "duration_days": "datediff(left_date, joined_date)",
        "is_current": _covers_release_date("joined_date", "left_date"),
    },
    finish=TransformStep(enrich.flag_team_overlaps),
    warning="overlaps_previous",
    headline=(
        "team_id",
        "player_id",
        "court_side",
        "duration_days",
        "is_current",
        "overlaps_previous",
    ),
)

MATCHES = ConformSpec(
    "matches",
    surrogate_key="match_sk",
    parents=(
        _OPTIONAL_BATCH_PARENT,
        ParentReference("regions", "region_id", required=False),
    ),
    prepare=TransformStep(enrich.with_stated_winner, reads=("match_sides",)),
    rules=(
        FOREIGN_KEY_RULE,
        *build_parse_rules(INVALID_DATE, catalog.MATCHES, "match_date"),
        Rule(
            OUT_OF_RANGE,
            "winning_team_id",
            "winning_team_id IS NOT NULL AND winner IS NULL",
            "is not on one side",
        ),
    ),
    derived={"completed": "winner IS NOT NULL"},
    headline=(
        "match_date",
        "match_type",
        "region_id",
        "batch_id",
        "winner",
        "completed",
    ),
)

MATCH_SIDES = ConformSpec(
    "match_sides",
    surrogate_key="side_sk",
    parents=(
        ParentReference(
            "matches", "match_id", carry=("match_date", "winner AS _winner")
        ),
        _TEAM_PARENT,
    ),
    rules=(FOREIGN_KEY_RULE, *_required_range_rules("team_number", "IN (1, 2)")),
    derived={"won": "team_number = _winner"},
    finish=TransformStep(enrich.flag_side_count),
    warning="side_count_warning",
    headline=(
        "match_id",
        "team_id",
        "team_number",
        "team_rating",
        "match_date",
        "won",
        "side_count_warning",
    ),
)

MATCH_PLAYERS = ConformSpec(
    "match_players",
    surrogate_key="slot_sk",
    parents=(
        ParentReference(
            "match_sides",
            "match_team_id",
            carry=("match_id", "team_id", "team_number", "match_date"),
        ),
        _PLAYER_PARENT,
    ),
    rules=(FOREIGN_KEY_RULE, _VALID_POSITION_RULE),
    finish=TransformStep(enrich.check_lineups, reads=("team_memberships",)),
    final_rules=(
        Rule(
            "INVALID_PARTICIPANT_CARDINALITY",
            "player_id",
            "_slots_on_side > 1",
            "is on this side several times",
        ),
        Rule(
            "PLAYER_ON_BOTH_MATCH_SIDES",
            "player_id",
            "_slots_in_match > 1",
            "is also on another side",
        ),
    ),
    warning="history_warning",
    headline=("player_id", "match_id", "team_id", "history_warning", "quality_score"),
)

MATCH_GAMES = ConformSpec(
    "match_games",
    surrogate_key="game_sk",
    parents=(ParentReference("matches", "match_id"),),
    rules=(
        FOREIGN_KEY_RULE,
        *_required_range_rules("game_number", ">= 1"),
        *_required_range_rules("team_one_score", ">= 0"),
        *_required_range_rules("team_two_score", ">= 0"),
        *_required_range_rules("winning_team_number", "IN (1, 2)"),
        WINNER_SCORE_RULE,
        _range_rule("target_score", ">= 0"),
        _range_rule("win_by", ">= 0"),
        Rule(
            OUT_OF_RANGE,
            "actual_team_one_score_share",
            f"abs(stated_share - try_divide(team_one_score, {_TOTAL_POINTS})) > {SHARE_TOLERANCE}D",
            "does not agree with the scores",
        ),
    ),
    derived={
        "total_points": _TOTAL_POINTS,
        "margin": "abs(team_one_score - team_two_score)",
        "close_game": f"margin <= {CLOSE_GAME_MARGIN}",
        "extended_game": "(greatest(team_one_score, team_two_score) > target_score) IS TRUE",
    },
    headline=(
        "match_id",
        "game_number",
        "total_points",
        "margin",
        "close_game",
        "extended_game",
    ),
)

SPECS = {
    spec.entity: spec
    for spec in (
        BATCHES,
        REGIONS,
        PLAYERS,
        REGISTRATIONS,
        ASSESSMENTS,
        CLUBS,
        CLUB_MEMBERSHIPS,
        TEAMS,
        TEAM_MEMBERSHIPS,
        MATCHES,
        MATCH_SIDES,
        MATCH_PLAYERS,
        MATCH_GAMES,
    )
}
