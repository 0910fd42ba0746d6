WITH partnerships AS (
    SELECT coalesce(resolved_team_id::TEXT, s.player_one || ':' || s.player_two) AS partnership_key,
        max(resolved_team_id) AS team_id, max(s.player_one) AS player_one, max(s.player_two) AS player_two,
        count(*) AS match_count, avg(won::INT) AS win_rate,
            (sum(won::DOUBLE) + 1.5) / (count(*) + 3) AS shrunk_win_rate,
        win_rate - coalesce(avg(expected), 0) AS above_expectation,
        min(match_date) AS first_match, max(match_date) AS last_match
    FROM ${resolved_sides} s
    GROUP BY 1
), careers AS (
    SELECT * FROM ${player_form_features} WHERE evidence_window = 'career'
)
SELECT p.* EXCLUDE (first_match, last_match), p.win_rate - list_avg([a.win_rate, b.win_rate]) AS synergy,
    (last_match - first_match + 1)::INT AS duration_days, ((FROM ${as_of_day}) - last_match)::INT AS idle_days
FROM partnerships p LEFT JOIN careers a ON a.player_id = player_one LEFT JOIN careers b ON b.player_id = player_two
