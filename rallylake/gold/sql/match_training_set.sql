WITH features AS (
    SELECT c.*, r.win_rate AS form
    FROM ${team_form_features} c JOIN ${team_form_features} r USING (team_id)
    WHERE c.evidence_window = 'career' AND r.evidence_window = 'trailing_90'
)
SELECT p.match_id, split_name, side_one_won, team_rating - opponent_rating AS rating_diff, a.form - b.form AS form_diff,
    a.shrunk_win_rate - b.shrunk_win_rate AS win_rate_diff, a.schedule_strength - b.schedule_strength AS schedule_diff,
    a.duration_days - b.duration_days AS duration_diff, a.consistency - b.consistency AS consistency_diff,
    a.reliability - b.reliability AS reliability_diff
FROM ${baseline_predictions} p
JOIN ${match_sides} s ON s.match_id = p.match_id AND team_number = 1
LEFT JOIN features a ON a.team_id = team_one_id
LEFT JOIN features b ON b.team_id = team_two_id
