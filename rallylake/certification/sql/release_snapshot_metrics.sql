WITH statuses AS (
    SELECT coalesce(player_status_text, 'UNKNOWN') AS status,
        sum(copies) / (SELECT count(*) FROM player_master) AS part,
        sum(copies * rating) / sum(copies) FILTER (rating IS NOT NULL) AS mean_rating
    FROM ${read_players}
    GROUP BY 1
)
SELECT 'rows:' || n.source_table AS metric, count(k.source_table)::DOUBLE AS amount
FROM ${source_names} n LEFT JOIN ${source_keys} k ON k.source_table = n.source_table GROUP BY ALL
UNION ALL SELECT 'status:' || status, part FROM statuses
UNION ALL SELECT 'active_rate', coalesce(max(part), 0) FROM statuses WHERE status = 'ACTIVE'
UNION ALL SELECT 'rated_players', coalesce(sum(copies), 0) FROM ${read_players} WHERE rating_text IS NOT NULL
UNION ALL SELECT 'mean_rating', avg(mean_rating) FROM statuses
UNION ALL
SELECT 'candidate_teams', coalesce(sum(copies), 0) FROM ${read_teams} JOIN ${complete_teams} ON team_id = id
WHERE team_status_text = 'ACTIVE' AND sides > 0
