"""Silver views over the catalog tables of accepted rows, defined in Spark SQL so they can be persisted in the catalog.

:mod:`rallylake.silver.views` builds the same results from any release, persisted or not. These queries are simpler
because accepted rows already include country, court side and ``is_current``, and every accepted side is numbered
1 or 2.
"""

from __future__ import annotations

from typing import NamedTuple

from rallylake.functions.reading import single_spaced


class CatalogView(NamedTuple):
    """A SQL view definition. In ``query``, ``{name}`` resolves to a table or an earlier view in the same namespace."""

    name: str
    key: str
    comment: str
    query: str


CURRENT_MEMBERSHIPS = CatalogView(
    "current_memberships",
    "id",
    "Team memberships that cover the release date",
    """
    SELECT id, team_id, player_id, court_side, joined_date, left_date FROM {conform_team_memberships} WHERE is_current
    """,
)

ACTIVE_PLAYERS = CatalogView(
    "active_player_directory",
    "player_id",
    "Active players with their name, country, region and number of current teams",
    f"""
    SELECT player_id, name, {single_spaced("name")} AS plain_name, players.country, gender, rating, region_name,
        coalesce(teams, 0) AS current_teams
    FROM {{conform_players}} players
    LEFT JOIN {{conform_regions}} regions ON regions.id = home_region_id
    LEFT JOIN (SELECT player_id, count(DISTINCT team_id) AS teams FROM {{current_memberships}} GROUP BY player_id)
        USING (player_id)
    WHERE active
    """,
)

TEAM_ROSTERS = CatalogView(
    "team_rosters",
    "team_id",
    "Every team with its current memberships, and whether there are exactly two",
    """
    WITH rosters AS (
        SELECT team_id, sort_array(collect_list(struct(player_id, id AS membership_id, name, court_side))) AS members
        FROM {current_memberships} LEFT JOIN {conform_players} USING (player_id)
        GROUP BY team_id
    )
    SELECT id AS team_id, category, coalesce(members, array()) AS roster, bigint(size(roster)) AS roster_size,
        if(roster_size = 2, 'OK', 'WARNING') AS roster_status
    FROM {conform_teams} LEFT JOIN rosters ON team_id = id
    """,
)

MATCH_RESULTS = CatalogView(
    "match_results",
    "match_id",
    "Every match with both teams, the stated winner, point totals, region and batch",
    """
    WITH lineups AS (
        SELECT matches.id AS match_id, matches.match_date, match_type, region_id, batch_id,
            min_by(team_id, if(team_number = 1, sides.id, NULL)) AS team_one_id,
            min_by(team_id, if(team_number = 2, sides.id, NULL)) AS team_two_id,
            bit_or(if(team_id = winning_team_id, team_number, 0)) AS winning_sides
        FROM {conform_matches} matches LEFT JOIN {conform_match_sides} sides ON sides.match_id = matches.id
        GROUP BY matches.id, matches.match_date, match_type, region_id, batch_id
    ), scores AS (
        SELECT match_id, count(*) AS games, sum(team_one_score) AS one, sum(team_two_score) AS two
        FROM {conform_match_games}
        GROUP BY match_id
    )
    SELECT match_id, match_date, match_type, team_one_id, team_two_id,
        if(winning_sides IN (1, 2), winning_sides, NULL) AS winner, coalesce(games, 0) AS game_count,
        coalesce(one, 0) AS team_one_points, coalesce(two, 0) AS team_two_points, region_name, batch_date
    FROM lineups
    LEFT JOIN scores USING (match_id)
    LEFT JOIN {conform_regions} regions ON regions.id = region_id
    LEFT JOIN {conform_batches} batches ON batches.id = batch_id
    """,
)

PLAYER_MATCH_HISTORY = CatalogView(
    "player_match_history",
    "slot_id",
    "Every appearance of every player, with team, opponent and result",
    """
    WITH leading_sides AS (
        SELECT match_id, min(id) AS first_side_id, max(team_id) FILTER (WHERE place = 1) AS first_team_id,
            max(team_id) FILTER (WHERE place = 2) AS second_team_id
        FROM (SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY id) AS place FROM {conform_match_sides})
        WHERE place <= 2
        GROUP BY match_id
    ), outcomes AS (
        SELECT match_id, region_id, bit_or(if(team_id = winning_team_id, team_number, 0)) AS winning_sides
        FROM {conform_match_sides} JOIN {conform_matches} matches ON matches.id = match_id
        GROUP BY match_id, region_id
    )
    SELECT slots.id AS slot_id, player_id, name, match_id, match_date, regions.region_name, team_id,
        if(side_id = first_side_id, second_team_id, first_team_id) AS opponent_team_id,
        CASE winning_sides WHEN team_number THEN 'WIN' WHEN 3 - team_number THEN 'LOSS' END AS result
    FROM {conform_match_players} slots
    JOIN leading_sides USING (match_id)
    JOIN outcomes USING (match_id)
    LEFT JOIN {conform_regions} regions ON regions.id = region_id
    LEFT JOIN {conform_players} USING (player_id)
    """,
)

CATALOG_VIEWS = (
    CURRENT_MEMBERSHIPS,
    ACTIVE_PLAYERS,
    TEAM_ROSTERS,
    MATCH_RESULTS,
    PLAYER_MATCH_HISTORY,
)
