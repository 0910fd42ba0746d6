SELECT batch_month, x.player_id, player_rating_at_match AS player_rating
FROM ${kept_slots} x
JOIN ${kept_sides} s ON s.id = match_team_id
JOIN ${kept_matches} m ON m.id = s.match_id
JOIN ${kept_batches} b ON b.id = m.batch_id
WHERE x.player_id IS NOT NULL AND batch_month IS NOT NULL
