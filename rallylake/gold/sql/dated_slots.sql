SELECT x.player_id, player_rating_at_match AS rating, region_id, match_date
FROM ${kept_slots} x JOIN ${kept_sides} s ON s.id = match_team_id JOIN ${kept_matches} m ON m.id = s.match_id
WHERE match_date IS NOT NULL
