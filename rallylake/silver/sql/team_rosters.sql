SELECT t.id AS team_id, category,
    coalesce(list({
        player_id: m.player_id,
        membership_id: m.id,
        name: name,
        court_side: CASE player_position WHEN 1 THEN 'LEFT' WHEN 2 THEN 'RIGHT' END
    } ORDER BY m.player_id NULLS FIRST, m.id) FILTER (m.id IS NOT NULL), []) AS roster,
    count(m.id) AS roster_size,
    if(count(m.id) = 2, 'OK', 'WARNING') AS roster_status
FROM ${kept_teams} t
LEFT JOIN ${current_memberships} m ON m.team_id = t.id
LEFT JOIN ${kept_players} p ON p.player_id = m.player_id
GROUP BY t.id, category
