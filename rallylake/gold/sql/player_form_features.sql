SELECT player_id, evidence_window, count(match_id) AS match_count, count(*) FILTER (won) AS wins,
    wins / nullif(match_count, 0) AS win_rate,
    sum(games_won) / nullif(sum(games_won) + sum(games_lost), 0) AS game_win_rate,
    avg(point_share) AS avg_point_share, avg(opponent_rating) AS schedule_strength,
    win_rate - coalesce(avg(expected), 0) AS above_expectation,
    count(*) FILTER (won AND expected < 0.5) / nullif(wins, 0) AS upset_rate,
    count(*) FILTER (NOT won AND expected > 0.5) / nullif(match_count - wins, 0) AS favorite_loss_rate,
    sum(won::INT * pow(0.5, age / 60)) / nullif(sum(pow(0.5, age / 60)), 0) AS weighted_win_rate
FROM ${player_window_matches}
GROUP BY player_id, evidence_window
