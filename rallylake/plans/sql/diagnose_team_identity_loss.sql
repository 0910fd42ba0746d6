WITH per_match AS (
    SELECT count(*) AS sides, count(team_id) AS team_ids FROM match_teams GROUP BY match_id
), measured (measure, bucket, amount) AS (
    SELECT 'side_rows', 0::BIGINT, count(*) FROM match_teams
    UNION ALL SELECT 'with_team_id', 0, count(team_id) FROM match_teams
    UNION ALL SELECT 'with_team_number', 0, count(team_number) FROM match_teams
    UNION ALL
    SELECT 'winner_by_team_id', 0, count(*) FROM match_records m
    WHERE EXISTS (FROM match_teams s WHERE match_id = m.id AND team_number IS NOT NULL AND team_id = winning_team_id)
    UNION ALL
    SELECT 'winner_by_side_id', 0, count(*) FROM match_records m
    WHERE EXISTS (FROM match_teams s WHERE match_id = m.id AND team_number IS NOT NULL AND s.id = winning_team_id)
    UNION ALL SELECT 'sides_per_match', sides, count(*) FROM per_match GROUP BY sides
    UNION ALL SELECT 'team_ids_per_match', team_ids, count(*) FROM per_match GROUP BY team_ids
)
SELECT unnest(['RAW', 'BRONZE']) AS layer, * FROM measured
