WITH decided AS (
    SELECT * FROM ${kept_matches} WHERE winning_team_id IS NOT NULL
), game_winners AS (
    SELECT match_id, winning_team_number FROM ${kept_games} WHERE winning_team_number IS NOT NULL
    GROUP BY match_id, winning_team_number
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY count(*) DESC, winning_team_number) = 1
), examined (rule, id, fails) AS (
    SELECT 'side_count', id, (SELECT count(*) FROM ${kept_sides} s WHERE s.match_id = m.id) <> 2 FROM decided m
    UNION ALL SELECT 'no_games', id, NOT EXISTS (FROM ${kept_games} g WHERE g.match_id = m.id) FROM decided m
    UNION ALL
    SELECT 'winner_absent', id, NOT EXISTS (FROM ${kept_sides} s WHERE s.match_id = m.id AND team_id = winning_team_id)
    FROM decided m
    UNION ALL
    SELECT 'slot_count', id, (SELECT count(*) FROM ${kept_slots} WHERE match_team_id = s.id) <> 2 FROM ${kept_sides} s
    UNION ALL
    SELECT 'unknown_team', id, team_id IS NOT NULL AND team_id NOT IN (SELECT id FROM ${kept_teams}) FROM ${kept_sides}
    UNION ALL
    SELECT 'winner_games', id, winner <> winning_team_number
    FROM ${kept_matches} m
    LEFT JOIN ${stated_winners} w ON w.match_id = m.id
    LEFT JOIN game_winners g ON g.match_id = m.id
)
SELECT rule, severity, count(id) AS evaluated, count(id) FILTER (fails) AS failed,
    100 * failed / nullif(evaluated, 0) AS failure_pct,
    coalesce(array_to_string((list(id ORDER BY id) FILTER (fails))[:10], ','), '') AS sample_keys
FROM (VALUES
    ('side_count', 'WARNING'), ('no_games', 'WARNING'), ('winner_absent', 'ERROR'),
    ('slot_count', 'WARNING'), ('unknown_team', 'ERROR'), ('winner_games', 'ERROR')
) rules (rule, severity)
LEFT JOIN examined USING (rule)
GROUP BY rule, severity
