SELECT x.id, x.verdict, x.player_id, match_id, x.team_id,
    count(t.id) > 0 AND count(t.id) FILTER (
        (joined_date IS NULL OR joined_date <= match_date) AND (left_date IS NULL OR left_date >= match_date)
    ) = 0 AS history_warning,
    if(history_warning, 95, 100) AS quality_score
FROM ${accepted_slots} x
JOIN ${accepted_matches} m ON m.id = match_id
LEFT JOIN ${accepted_team_memberships} t ON t.team_id = x.team_id AND t.player_id = x.player_id
GROUP BY x.id, x.verdict, x.player_id, match_id, x.team_id
UNION ALL BY NAME
SELECT id, verdict FROM ${judged_slots} WHERE verdict <> 'ACCEPTED'
