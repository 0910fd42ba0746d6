SELECT m.id AS match_id, match_date, match_type,
    (SELECT team_id FROM ${kept_sides} s WHERE s.match_id = m.id AND team_number = 1 ORDER BY s.id LIMIT 1)
        AS team_one_id,
    (SELECT team_id FROM ${kept_sides} s WHERE s.match_id = m.id AND team_number = 2 ORDER BY s.id LIMIT 1)
        AS team_two_id,
    winner, coalesce(games, 0) AS game_count, coalesce(one, 0)::BIGINT AS team_one_points,
    coalesce(two, 0)::BIGINT AS team_two_points, region_name, batch_month AS batch_date
FROM ${kept_matches} m
LEFT JOIN ${stated_winners} w ON w.match_id = m.id
LEFT JOIN (
    SELECT match_id, count(*) AS games, sum(team_one_score) AS one, sum(team_two_score) AS two
    FROM ${kept_games} GROUP BY ALL
) g ON g.match_id = m.id
LEFT JOIN ${kept_regions} r ON r.id = region_id
LEFT JOIN ${kept_batches} b ON b.id = batch_id
