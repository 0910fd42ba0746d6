WITH relations (child_table, child_column, parent_table, held) AS (
    SELECT 'club_memberships', 'player_id', 'player_master', list(player_id) FROM club_memberships
    UNION ALL SELECT 'player_registrations', 'player_id', 'player_master', list(player_id) FROM player_registrations
    UNION ALL
    SELECT 'player_assessment_history', 'player_id', 'player_master', list(player_id) FROM player_assessment_history
    UNION ALL SELECT 'team_memberships', 'player_id', 'player_master', list(player_id) FROM team_memberships
    UNION ALL SELECT 'match_team_players', 'player_id', 'player_master', list(player_id) FROM match_team_players
    UNION ALL SELECT 'team_memberships', 'team_id', 'teams', list(team_id) FROM team_memberships
    UNION ALL SELECT 'match_teams', 'team_id', 'teams', list(team_id) FROM match_teams
    UNION ALL SELECT 'match_teams', 'match_id', 'match_records', list(match_id) FROM match_teams
    UNION ALL SELECT 'match_games', 'match_id', 'match_records', list(match_id) FROM match_games
    UNION ALL SELECT 'match_records', 'batch_id', 'monthly_batches', list(batch_id) FROM match_records
    UNION ALL SELECT 'match_team_players', 'match_team_id', 'match_teams', list(match_team_id) FROM match_team_players
), checked AS (
    SELECT *, held IS NOT NULL
        AND NOT EXISTS (FROM ${source_keys} WHERE source_table = parent_table AND source_key = held) AS orphan
    FROM (SELECT * REPLACE (unnest(coalesce(held, [NULL])) AS held) FROM relations)
)
SELECT child_table, child_column, parent_table, count(held) AS checked_rows, count(*) FILTER (orphan) AS orphan_rows,
    count(DISTINCT held) FILTER (orphan) AS orphan_keys, if(orphan_rows = 0, 'PASS', 'FAIL') AS status
FROM checked
GROUP BY child_table, child_column, parent_table
