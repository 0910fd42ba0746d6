SELECT e.match_id, s.team_number, s.id AS side_id, match_date, s.team_id, s.average_team_rating AS team_rating,
    o.team_id AS opponent_team_id, o.average_team_rating AS opponent_rating,
    s.players[1] AS player_one, s.players[2] AS player_two, s.team_number = winner AS won,
    wins[s.team_number] AS games_won, wins[o.team_number] AS games_lost,
    points[s.team_number] AS points_for, points[o.team_number] AS points_against,
    points_for / nullif(points_for + points_against, 0) AS point_share, close_games,
    games >= 3 AND list_min(wins) >= 1 AS deciding_game,
    1 / (1 + pow(10, (opponent_rating - team_rating) / 400)) AS expected
FROM ${match_eligibility} e
JOIN ${kept_matches} m ON m.id = e.match_id
JOIN ${side_players} s ON s.match_id = e.match_id AND len(s.players) > 0
JOIN ${side_players} o ON o.match_id = e.match_id AND len(o.players) > 0 AND o.id <> s.id
JOIN (
    SELECT match_id, count(*) AS games,
        [count(*) FILTER (winning_team_number = 1), count(*) FILTER (winning_team_number = 2)] AS wins,
        [sum(coalesce(team_one_score, 0)), sum(coalesce(team_two_score, 0))]::BIGINT[] AS points,
        count(*) FILTER (abs(team_one_score::BIGINT - team_two_score) <= 2) AS close_games
    FROM ${counted_games} GROUP BY ALL
) g ON g.match_id = e.match_id
WHERE status = 'PLAYED'
