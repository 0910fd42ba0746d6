SELECT date_trunc('month', match_date)::DATE AS match_month, count(*) FILTER (NOT delivered) AS sides_before,
    count(*) AS sides_after, bool_or(delivered) AS restated, count(*) FILTER (asked) AS as_of_sides,
    coalesce(len(list_distinct(flatten(list([player_one, player_two]) FILTER (asked)))), 0) AS as_of_players,
    coalesce(sum(points_for) FILTER (asked), 0)::BIGINT AS as_of_points
FROM (
    SELECT *, match_id IN (FROM ${latest_delivery}) AS delivered, match_date <= (FROM ${as_of_day}) - 90 AS asked
    FROM ${match_sides}
)
GROUP BY match_month
