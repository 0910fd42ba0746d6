SELECT x.id AS slot_id, x.player_id, name, m.id AS match_id, match_date, region_name, s.team_id,
    (SELECT o.team_id FROM ${kept_sides} o WHERE o.match_id = m.id AND o.id <> s.id ORDER BY o.id LIMIT 1)
        AS opponent_team_id,
    CASE WHEN winner IS NULL OR team_number IS NULL THEN NULL WHEN winner = team_number THEN 'WIN' ELSE 'LOSS' END
        AS result
FROM ${kept_slots} x
JOIN ${kept_sides} s ON s.id = match_team_id
JOIN ${kept_matches} m ON m.id = s.match_id
LEFT JOIN ${stated_winners} w ON w.match_id = m.id
LEFT JOIN ${kept_players} p ON p.player_id = x.player_id
LEFT JOIN ${kept_regions} r ON r.id = region_id
