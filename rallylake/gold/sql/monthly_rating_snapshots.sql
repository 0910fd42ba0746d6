WITH months AS (
    SELECT player_id, unnest(generate_series(first_month, (FROM ${as_of_day}), INTERVAL 1 MONTH))::DATE
        AS snapshot_month
    FROM (SELECT player_id, date_trunc('month', min(rating_date)) AS first_month FROM ${rating_history} GROUP BY ALL)
)
SELECT m.player_id, snapshot_month, rating, match_count, rating_date AS last_match_date,
    (
        SELECT count(*) FROM ${rating_events} e
        WHERE e.player_id = m.player_id AND date_trunc('month', match_date) = snapshot_month
    ) AS matches_in_month,
    row_number() OVER (PARTITION BY snapshot_month ORDER BY round(rating, 8) DESC, m.player_id) AS month_rank
FROM months m ASOF JOIN ${rating_history} h ON h.player_id = m.player_id AND last_day(snapshot_month) >= rating_date
