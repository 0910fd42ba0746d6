WITH ratings AS (
    SELECT match_team_id, player_id, max(player_rating_at_match) AS rating FROM ${kept_slots} GROUP BY ALL
)
SELECT match_id, a.player_id, b.player_id AS partner_id, side_id, team_number, match_date, won, games_won, games_lost,
    point_share, points_for - points_against AS point_difference, opponent_rating, expected,
    a.rating AS player_rating, b.rating AS partner_rating
FROM ${match_sides}
JOIN ratings a ON a.match_team_id = side_id
JOIN ratings b ON b.match_team_id = side_id AND b.player_id <> a.player_id
