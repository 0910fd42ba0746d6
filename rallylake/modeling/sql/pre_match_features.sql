WITH players AS (
    SELECT p.match_id, p.player_id, if(p.team_number = 1, 0.5, -0.5) AS weight,
        ln(1 + count(h.match_id)) AS experience,
        (count(*) FILTER (h.won) + 1.5) / (count(h.match_id) + 3) AS win_rate,
        (count(*) FILTER (h.won AND p.match_date - h.match_date <= 90) + 1.5)
            / (count(*) FILTER (p.match_date - h.match_date <= 90) + 3) AS form,
        ln(1 + count(*) FILTER (h.partner_id = p.partner_id)) AS together
    FROM ${player_matches} p LEFT JOIN ${player_matches} h ON h.player_id = p.player_id AND h.match_date < p.match_date
    GROUP BY p.match_id, p.player_id, p.team_number
)
SELECT match_id, b.match_date, split_name, side_one_won, team_rating - opponent_rating AS rating_diff,
    sum(weight * experience) AS experience_diff, sum(weight * win_rate) AS win_rate_diff,
    sum(weight * form) AS form_diff, sum(weight * together) AS together_diff
FROM ${baseline_predictions} b JOIN ${match_sides} USING (match_id) JOIN players USING (match_id)
WHERE team_number = 1
GROUP BY ALL
