WITH active AS (
    SELECT t.id, count(m.id) AS memberships, list_sort(list_distinct(list(player_id))) AS players
    FROM ${kept_teams} t LEFT JOIN ${current_memberships} m ON m.team_id = t.id
    WHERE team_status = 'ACTIVE'
    GROUP BY t.id
), examined (rule, id, fails) AS (
    SELECT 'roster_size', id, memberships <> 2 FROM active
    UNION ALL SELECT 'roster_players', id, len(players) <> 2 FROM active
    UNION ALL SELECT 'shared_pair', id, len(players) = 2 AND count(*) OVER (PARTITION BY players) > 1 FROM active
    UNION ALL
    SELECT 'unknown_member', id, p.player_id IS NULL
    FROM ${kept_team_memberships} m LEFT JOIN ${kept_players} p ON p.player_id = m.player_id
    UNION ALL
    SELECT 'unknown_participant', id, p.player_id IS NULL
    FROM ${kept_slots} x LEFT JOIN ${kept_players} p ON p.player_id = x.player_id
)
SELECT rule, severity, count(id) AS evaluated, count(id) FILTER (fails) AS failed,
    100 * failed / nullif(evaluated, 0) AS failure_pct,
    coalesce(array_to_string((list(id ORDER BY id) FILTER (fails))[:10], ','), '') AS sample_keys
FROM (VALUES
    ('roster_size', 'WARNING'), ('roster_players', 'ERROR'), ('shared_pair', 'WARNING'),
    ('unknown_member', 'ERROR'), ('unknown_participant', 'ERROR')
) rules (rule, severity)
LEFT JOIN examined USING (rule)
GROUP BY rule, severity
