SELECT *, if(match_number <= greatest(4 * count(*) OVER () // 5, 1), 'train', 'validation') AS split_name
FROM (
    SELECT e.match_id, a.match_date, a.team_id AS team_one_id, opponent_team_id AS team_two_id, won AS side_one_won,
        1 / (1 + pow(10, (coalesce(opponent_rating, 1500) - coalesce(team_rating, 1500)) / 400)) AS probability,
        if(coalesce(team_rating, 1500) >= coalesce(opponent_rating, 1500), 1, 2) AS predicted_winner,
        predicted_winner = winner AS correct,
        row_number() OVER (ORDER BY a.match_date, batch_sequence NULLS LAST, e.match_id) AS match_number
    FROM ${match_eligibility} e
    JOIN ${match_sides} a ON a.match_id = e.match_id AND team_number = 1
    JOIN ${kept_matches} m ON m.id = e.match_id
    LEFT JOIN ${kept_batches} b ON b.id = batch_id
    WHERE winner_stated
)
