SELECT id, verdict, match_id, game_number, team_one_score::BIGINT + team_two_score AS total_points,
    abs(team_one_score - team_two_score) AS margin, margin <= 2 AS close_game,
    coalesce(greatest(team_one_score, team_two_score) > target_score, false) AS extended_game
FROM ${accepted_games}
UNION ALL BY NAME
SELECT id, verdict FROM ${judged_games} WHERE verdict <> 'ACCEPTED'
