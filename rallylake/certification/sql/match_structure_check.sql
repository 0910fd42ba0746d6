WITH counts (rule, affected) AS (
    SELECT 'side_count', count(*) FROM (SELECT 1 FROM match_teams GROUP BY match_id HAVING count(*) <> 2)
    UNION ALL
    SELECT 'player_count', count(*)
    FROM (SELECT 1 FROM match_team_players GROUP BY match_team_id HAVING count(DISTINCT player_id) <> 2)
    UNION ALL
    SELECT 'winner', count(*) FROM match_records m
    WHERE winning_team_id IS NOT NULL
        AND NOT EXISTS (FROM match_teams WHERE match_id = m.id AND team_id = winning_team_id)
    UNION ALL
    SELECT 'game_sequence', count(*) FROM (
        SELECT 1 FROM match_games GROUP BY match_id, game_number
        HAVING game_number IS NULL OR game_number < 1 OR count(*) > 1
    )
    UNION ALL
    SELECT 'game_score', count(*) FROM match_games
    WHERE team_one_score IS NULL OR team_two_score IS NULL OR team_one_score < 0 OR team_two_score < 0
        OR team_one_score = team_two_score
        OR (winning_team_number = 1 AND team_one_score < team_two_score)
        OR (winning_team_number = 2 AND team_two_score < team_one_score)
    UNION ALL SELECT 'pair_identity', count(*) FROM ${pair_identity_conflicts}
)
SELECT *, if(affected = 0, 'PASS', 'FAIL') AS status FROM counts
