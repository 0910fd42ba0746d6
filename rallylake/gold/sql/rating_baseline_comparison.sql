WITH chances AS (
    SELECT split_name, side_one_won, 'DELIVERED' AS rating_source, probability AS chance FROM ${baseline_predictions}
    UNION ALL
    SELECT split_name, side_one_won, 'COMPUTED', e.expected
    FROM ${baseline_predictions} JOIN ${match_sides} USING (match_id) JOIN ${rating_events} e USING (match_id)
    WHERE team_number = 1 AND player_id = player_one
)
SELECT split_name, rating_source, count(*) AS row_count,
    avg(((round(chance, 8) >= 0.5) = side_one_won)::INT) AS accuracy,
    avg(-ln(if(side_one_won, p, 1 - p))) AS log_loss, avg(pow(p - side_one_won::INT, 2)) AS brier_score
FROM (SELECT *, least(greatest(chance, 1e-15), 1 - 1e-15) AS p FROM chances)
GROUP BY ALL
