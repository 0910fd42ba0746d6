WITH sides AS (
    SELECT s.id AS side_id, match_id, match_date, players, t.id AS direct_team
    FROM ${side_players} s
    JOIN ${kept_matches} m ON m.id = match_id AND match_date IS NOT NULL
    LEFT JOIN ${kept_teams} t ON t.id = team_id
        AND match_date BETWEEN coalesce(formation_date, '-infinity') AND coalesce(dissolution_date, 'infinity')
), held AS (
    SELECT team_id, [a.player_id, b.player_id] AS players,
        greatest(a.joined_date, b.joined_date, DATE '-infinity') AS since,
        least(a.left_date, b.left_date, DATE 'infinity') AS till
    FROM ${kept_team_memberships} a JOIN ${kept_team_memberships} b USING (team_id)
    WHERE a.player_id < b.player_id AND since <= till
), holders AS (
    SELECT side_id, match_id, direct_team, list_distinct(list(team_id)) AS ever,
        list(DISTINCT t.id) FILTER (
            t.id IS NOT NULL AND match_date BETWEEN greatest(since, formation_date) AND least(till, dissolution_date)
        ) AS that_day
    FROM sides LEFT JOIN held USING (players) LEFT JOIN ${kept_teams} t ON t.id = team_id
    GROUP BY ALL
), decided AS (
    SELECT side_id, match_id, CASE
            WHEN direct_team IS NOT NULL THEN 'DIRECT_VALID_TEAM_ID'
            WHEN len(that_day) = 1 THEN 'ACTIVE_MEMBERSHIP_PAIR'
            WHEN len(that_day) > 1 THEN 'AMBIGUOUS'
            WHEN len(ever) = 1 THEN 'UNIQUE_HISTORICAL_PAIR'
            WHEN len(ever) > 1 THEN 'AMBIGUOUS'
            ELSE 'UNRESOLVED'
        END AS method,
        CASE method
            WHEN 'DIRECT_VALID_TEAM_ID' THEN 1 WHEN 'ACTIVE_MEMBERSHIP_PAIR' THEN 0.9
            WHEN 'UNIQUE_HISTORICAL_PAIR' THEN 0.6 ELSE 0
        END::DOUBLE AS confidence,
        CASE method
            WHEN 'DIRECT_VALID_TEAM_ID' THEN direct_team WHEN 'ACTIVE_MEMBERSHIP_PAIR' THEN that_day[1]
            WHEN 'UNIQUE_HISTORICAL_PAIR' THEN ever[1]
        END AS resolved_team_id
    FROM holders
)
SELECT d.*, (team_status = 'ACTIVE' AND team_type IS DISTINCT FROM 'AD_HOC') IS TRUE AS attributable
FROM decided d LEFT JOIN ${kept_teams} t ON t.id = resolved_team_id
