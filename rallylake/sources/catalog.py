"""Schemas, code lists and foreign keys for the twelve source tables of a release."""

from __future__ import annotations

from rallylake.functions.reading import parse_code
from rallylake.sources.layout import Field, FieldKind, Layout

# Code lists: each canonical value maps to the synonyms that are normalized to it.
COUNTRIES = {
    "USA": ("US", "UNITED STATES", "UNITED STATES OF AMERICA"),
    "CAN": ("CA", "CANADA"),
}
GENDERS = {"M": ("MALE",), "F": ("FEMALE",)}
HANDS = {"LEFT": ("L",), "RIGHT": ("R",), "AMBIDEXTROUS": ("BOTH",)}
PLAYER_STATUSES = {
    "ACTIVE": ("TRUE", "T", "YES", "Y", "1"),
    "INACTIVE": ("FALSE", "F", "NO", "N", "0"),
}
TEAM_STATUSES = {"ACTIVE": (), "INACTIVE": ("DORMANT",), "DISSOLVED": ("RETIRED",)}
DIVISIONS = {
    "MENS": ("MENS_DOUBLES",),
    "WOMENS": ("WOMENS_DOUBLES",),
    "MIXED": ("MIXED_DOUBLES",),
    "OPEN": ("OPEN_DOUBLES",),
}
TEAM_TYPES = {"COMPETITIVE": (), "AD_HOC": ("AD HOC",), **DIVISIONS}

_ID = Field("id", FieldKind.ID)
_PLAYER_ID = Field("player_id", FieldKind.ID)
_TEAM_ID = Field("team_id", FieldKind.ID)
_MATCH_ID = Field("match_id", FieldKind.ID)
_REGION_ID = Field("region_id", FieldKind.ID)
_BATCH_ID = Field("batch_id", FieldKind.ID)
_COUNTRY = Field(
    "country_code",
    FieldKind.CODE,
    COUNTRIES,
    read_as="country",
    aliases=("country", "country_name"),
)
_POSITION = Field("player_position", FieldKind.INT, aliases=("position",))
_JOINED_DATE = Field("joined_date", FieldKind.DATE, aliases=("start_date",))
_LEFT_DATE = Field("left_date", FieldKind.DATE, aliases=("end_date",))

REGIONS = Layout(
    "regions",
    (
        _ID,
        Field("region_name", FieldKind.TEXT, aliases=("name",)),
        Field("province_state", FieldKind.CODE, aliases=("province", "state")),
        _COUNTRY,
    ),
)

BATCHES = Layout(
    "monthly_batches",
    (
        _ID,
        Field(
            "batch_month",
            FieldKind.MONTH,
            read_as="batch_date",
            aliases=("batch_date",),
        ),
        Field("batch_sequence", FieldKind.INT),
        Field("batch_type", FieldKind.CODE),
        Field("batch_status", FieldKind.CODE),
    ),
)

PLAYERS = Layout(
    "player_master",
    (
        Field("player_id", FieldKind.ID, aliases=("id",)),
        Field("first_name", FieldKind.TEXT),
        Field("last_name", FieldKind.TEXT),
        Field("display_name", FieldKind.TEXT),
        Field("birth_date", FieldKind.DATE, aliases=("dob",)),
        Field("gender", FieldKind.CODE, GENDERS),
        Field("dominant_hand", FieldKind.CODE, HANDS),
        Field("home_region_id", FieldKind.ID, aliases=("region_id",)),
        _COUNTRY,
        Field("rating", FieldKind.NUMBER),
        Field("confidence_score", FieldKind.DOUBLE),
        Field(
            "player_status",
            FieldKind.CODE,
            PLAYER_STATUSES,
            aliases=("status", "active_flag"),
        ),
    ),
    derived={
        "name": "coalesce(display_name, nullif(concat_ws(' ', first_name, last_name), ''))"
    },
)

REGISTRATIONS = Layout(
    "player_registrations",
    (
        _ID,
        _PLAYER_ID,
        _BATCH_ID,
        Field(
            "registration_month",
            FieldKind.MONTH,
            read_as="start_date",
            aliases=("registration_date",),
        ),
        Field(
            "effective_end_date",
            FieldKind.DATE,
            read_as="end_date",
            aliases=("end_date",),
        ),
        Field("registration_source", FieldKind.CODE, aliases=("registration_type",)),
    ),
)

ASSESSMENTS = Layout(
    "player_assessment_history",
    (
        _ID,
        _PLAYER_ID,
        _BATCH_ID,
        Field("assessment_date", FieldKind.DATE),
        Field("assessment_type", FieldKind.CODE),
        Field("assessment_value", FieldKind.NUMBER),
        Field("confidence_score", FieldKind.NUMBER),
    ),
)

# Clubs have no source file of their own: club attributes are denormalized onto every club membership row.
CLUBS = Layout(
    "club_memberships",
    (
        Field("club_id", FieldKind.ID),
        Field("club_name", FieldKind.TEXT),
        _REGION_ID,
        _COUNTRY,
        Field("open_date", FieldKind.DATE, aliases=("founding_date",)),
        Field("close_date", FieldKind.DATE),
    ),
)
CLUB_PERIODS = Layout(
    "club_memberships", (_ID, CLUBS["club_id"], _PLAYER_ID, _JOINED_DATE, _LEFT_DATE)
)
CLUB_MEMBERSHIPS = Layout("club_memberships", CLUB_PERIODS.fields + CLUBS.fields[1:])

TEAMS = Layout(
    "teams",
    (
        Field("id", FieldKind.ID, aliases=("team_id",)),
        Field("team_type", FieldKind.CODE, TEAM_TYPES),
        Field(
            "team_division",
            FieldKind.CODE,
            DIVISIONS,
            read_as="division",
            aliases=("category",),
        ),
        Field("team_status", FieldKind.CODE, TEAM_STATUSES, aliases=("status",)),
        _COUNTRY,
        Field("formation_date", FieldKind.DATE, aliases=("start_date",)),
        Field("dissolution_date", FieldKind.DATE, aliases=("end_date",)),
    ),
    # Older exports had no division column and stored the division in team_type.
    derived={"category": parse_code("coalesce(team_division, team_type)", DIVISIONS)},
)
TEAM_EXPORT = Layout(
    "teams", (Field("team_id", FieldKind.ID, aliases=("id",)), *TEAMS.fields[2:])
)

TEAM_MEMBERSHIPS = Layout(
    "team_memberships", (_ID, _TEAM_ID, _PLAYER_ID, _POSITION, _JOINED_DATE, _LEFT_DATE)
)

MATCHES = Layout(
    "match_records",
    (
        Field("id", FieldKind.ID, aliases=("match_id",)),
        Field("match_date", FieldKind.DATE),
        _REGION_ID,
        Field("match_type", FieldKind.CODE),
        Field("court_type", FieldKind.CODE),
        Field("match_format", FieldKind.CODE),
        Field("winning_team_id", FieldKind.ID),
        _BATCH_ID,
    ),
)

SIDES = Layout(
    "match_teams",
    (
        _ID,
        _MATCH_ID,
        Field("team_number", FieldKind.INT),
        _TEAM_ID,
        Field("average_team_rating", FieldKind.DOUBLE, read_as="team_rating"),
    ),
)

SLOTS = Layout(
    "match_team_players",
    (
        _ID,
        Field("match_team_id", FieldKind.ID, read_as="side_id"),
        _PLAYER_ID,
        _POSITION,
        Field(
            "player_rating_at_match",
            FieldKind.DOUBLE,
            read_as="player_rating",
            aliases=("rating_at_match",),
        ),
    ),
)

GAMES = Layout(
    "match_games",
    (
        _ID,
        _MATCH_ID,
        Field("game_number", FieldKind.INT),
        Field("team_one_score", FieldKind.INT),
        Field("team_two_score", FieldKind.INT),
        Field("winning_team_number", FieldKind.INT),
        Field("target_score", FieldKind.INT),
        Field("win_by", FieldKind.INT),
        Field("actual_team_one_score_share", FieldKind.DOUBLE, read_as="stated_share"),
    ),
)

# Effective-dated status history. These tables are stored alongside a release and are not part of SOURCES.
_EFFECTIVE_DATE = Field("effective_date", FieldKind.DATE)
PLAYER_STATUS_HISTORY = Layout(
    "player_status_history",
    (_ID, _PLAYER_ID, _EFFECTIVE_DATE, PLAYERS["player_status"]),
)
TEAM_STATUS_HISTORY = Layout(
    "team_status_history", (_ID, _TEAM_ID, _EFFECTIVE_DATE, TEAMS["team_status"])
)

SOURCES = (
    REGIONS,
    BATCHES,
    PLAYERS,
    REGISTRATIONS,
    ASSESSMENTS,
    CLUB_MEMBERSHIPS,
    TEAMS,
    TEAM_MEMBERSHIPS,
    MATCHES,
    SIDES,
    SLOTS,
    GAMES,
)

ENTITIES = {
    "batches": BATCHES,
    "regions": REGIONS,
    "players": PLAYERS,
    "registrations": REGISTRATIONS,
    "assessments": ASSESSMENTS,
    "clubs": CLUBS,
    "club_memberships": CLUB_PERIODS,
    "teams": TEAMS,
    "team_memberships": TEAM_MEMBERSHIPS,
    "matches": MATCHES,
    "match_sides": SIDES,
    "match_players": SLOTS,
    "match_games": GAMES,
    "player_statuses": PLAYER_STATUS_HISTORY,
    "team_statuses": TEAM_STATUS_HISTORY,
}

# Each entry is (child table, foreign key column, parent table). The column references the parent's key.
FOREIGN_KEYS = (
    (CLUB_MEMBERSHIPS, "player_id", PLAYERS),
    (REGISTRATIONS, "player_id", PLAYERS),
    (ASSESSMENTS, "player_id", PLAYERS),
    (TEAM_MEMBERSHIPS, "player_id", PLAYERS),
    (SLOTS, "player_id", PLAYERS),
    (TEAM_MEMBERSHIPS, "team_id", TEAMS),
    (SIDES, "team_id", TEAMS),
    (SIDES, "match_id", MATCHES),
    (GAMES, "match_id", MATCHES),
    (MATCHES, "batch_id", BATCHES),
    (SLOTS, "match_team_id", SIDES),
)
