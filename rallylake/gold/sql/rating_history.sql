SELECT player_id, match_date AS rating_date, match_id AS last_match_id, post_rating AS rating,
    post_rating - lag(post_rating) OVER (PARTITION BY player_id ORDER BY match_date) AS rating_change,
    match_count, wins, match_count - wins AS losses,
    match_date = max(match_date) OVER (PARTITION BY player_id) AS is_current
FROM (
    SELECT *, count(*) OVER career AS match_count, count(*) FILTER (won) OVER career AS wins
    FROM ${rating_events}
    WINDOW career AS (PARTITION BY player_id ORDER BY event_number)
    QUALIFY event_number = max(event_number) OVER (PARTITION BY player_id, match_date)
)
