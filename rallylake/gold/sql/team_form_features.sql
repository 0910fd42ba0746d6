SELECT t.id AS team_id, evidence_window, count(match_id) AS match_count, avg(won::INT) AS win_rate,
    avg(opponent_rating) AS schedule_strength, win_rate - coalesce(avg(expected), 0) AS above_expectation,
    (sum(won::DOUBLE) + 1.5) / (match_count + 3) AS shrunk_win_rate,
    avg(won::INT) FILTER (close_games > 0) AS close_win_rate, avg(won::INT) FILTER (deciding_game) AS decider_win_rate,
    CASE WHEN match_count >= 5 THEN
        50 * win_rate + 25 * least(greatest(coalesce(1 - stddev_pop(point_share) / 0.25, 0), 0), 1)
            + 25 * least(greatest(coalesce(
                list_avg(list_sort(list(point_share))[:ceil(count(point_share) / 4)::BIGINT]), 0
            ), 0), 1)
    END AS consistency,
    (max(match_date) - min(match_date) + 1)::INT AS duration_days,
    100 * least(1, match_count / 3) * if(bool_and(attributable), 1, 0.6) AS reliability
FROM (SELECT id, unnest((SELECT list(w) FROM ${evidence_windows} w), recursive := true) FROM ${kept_teams}) t
LEFT JOIN ${resolved_sides} ON resolved_team_id = t.id AND match_date >= first_day
GROUP BY t.id, evidence_window
