from datetime import date

import pytest

from rallylake.gold.resolution import membership_spells, resolve_side_teams
from rallylake.sources.scratch import create_literal_df

MARCH, MAY, JUNE, JULY = (date(2024, month, 1) for month in (3, 5, 6, 7))

LINEUP_SCHEMA = "side_id long, match_id long, team_id long, player_count long, player_one long, player_two long"
MEMBERSHIP_SCHEMA = "team_id long, player_id long, joined_date date, left_date date"
TEAM_SCHEMA = "team_id long, team_type string, team_status string, formation_date date, dissolution_date date"

TEAMS = [
    (1, "COMPETITIVE", "ACTIVE", MARCH, None),
    (2, "AD_HOC", "ACTIVE", None, None),
    (3, None, "DISSOLVED", MARCH, MAY),
    *((team_id, None, "ACTIVE", None, None) for team_id in range(4, 10)),
]
# (team ID, player IDs, joined date, left date)
ROSTERS = [
    (1, (10, 12), MARCH, None),
    (1, (10, 12), MAY, JULY),
    (2, (20, 21), None, None),
    (3, (30, 31), None, None),
    (4, (40, 41), MARCH, JUNE),
    (5, (40, 41), MAY, JUNE),
    (6, (60,), None, MARCH),
    (6, (61,), MAY, None),
    (7, (70, 71), JULY, MARCH),
    (99, (90, 91), None, None),
]
# The side's team ID, player IDs and match date, then the expected method, resolved team ID and attributable flag.
CASES = {
    "own team id": (1, (40, 41), MAY, "DIRECT_VALID_TEAM_ID", 1, True),
    "last day of the lifetime": (3, (), MAY, "DIRECT_VALID_TEAM_ID", 3, False),
    "team not formed yet": (
        1,
        (20, 21),
        date(2024, 2, 29),
        "ACTIVE_MEMBERSHIP_PAIR",
        2,
        False,
    ),
    "overlapping periods count once": (
        None,
        (10, 12),
        JUNE,
        "ACTIVE_MEMBERSHIP_PAIR",
        1,
        True,
    ),
    "first day of the period": (
        None,
        (40, 41),
        MARCH,
        "ACTIVE_MEMBERSHIP_PAIR",
        4,
        True,
    ),
    "two teams that day": (None, (40, 41), JUNE, "AMBIGUOUS", None, False),
    "two teams in the past": (None, (40, 41), JULY, "AMBIGUOUS", None, False),
    "dissolved team": (3, (30, 31), JUNE, "UNIQUE_HISTORICAL_PAIR", 3, False),
    "team without a record": (99, (90, 91), JUNE, "UNIQUE_HISTORICAL_PAIR", 99, False),
    "members who never met": (None, (60, 61), JUNE, "UNRESOLVED", None, False),
    "reversed periods": (None, (70, 71), JUNE, "UNRESOLVED", None, False),
    "three players": (None, (10, 11, 12), JUNE, "UNRESOLVED", None, False),
}


@pytest.fixture(scope="module")
def resolved(spark):
    lineups, matches = [], []
    for case_id, (team_id, players, match_date, *_) in enumerate(CASES.values()):
        lineups.append(
            (
                case_id,
                case_id,
                team_id,
                len(players),
                min(players, default=None),
                max(players, default=None),
            )
        )
        matches.append((case_id, match_date))
    memberships = [
        (team_id, player, *period)
        for team_id, players, *period in ROSTERS
        for player in players
    ]
    resolved_df = resolve_side_teams(
        create_literal_df(spark, lineups, LINEUP_SCHEMA),
        create_literal_df(spark, matches, "match_id long, match_date date"),
        create_literal_df(spark, TEAMS, TEAM_SCHEMA),
        membership_spells(create_literal_df(spark, memberships, MEMBERSHIP_SCHEMA)),
    )
    return dict(zip(CASES, resolved_df.orderBy("side_id").collect(), strict=True))


@pytest.mark.parametrize("case", CASES)
def test_side_resolves_to_expected_team(resolved, case):
    side = resolved[case]
    assert (side.method, side.resolved_team_id, side.attributable) == CASES[case][3:]
