-- Every player and window, with one row per match in it or a single row of nulls.
SELECT p.player_id, evidence_window, m.* EXCLUDE (player_id), (FROM ${as_of_day}) - match_date AS age
FROM (SELECT player_id, unnest((SELECT list(w) FROM ${evidence_windows} w), recursive := true) FROM ${kept_players}) p
LEFT JOIN ${player_matches} m ON m.player_id = p.player_id AND match_date >= first_day
