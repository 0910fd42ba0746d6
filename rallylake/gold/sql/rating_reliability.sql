SELECT player_id, match_count, idle_days,
    100 * pow(greatest(1 - exp(-match_count / 10), 1e-9), 0.5)
        * pow(greatest(coalesce(pow(0.5, idle_days / 180), 0.25), 1e-9), 0.3)
        * pow(greatest(least(coalesce(quality, 0.5), 1), 1e-9), 0.2) AS reliability,
    200 - 2 * reliability AS uncertainty,
    CASE
        WHEN round(reliability, 8) >= 90 THEN 'VERY_HIGH'
        WHEN round(reliability, 8) >= 75 THEN 'HIGH'
        WHEN round(reliability, 8) >= 50 THEN 'MODERATE'
        WHEN round(reliability, 8) >= 25 THEN 'LOW'
        ELSE 'VERY_LOW'
    END AS band
FROM (
    SELECT player_id, if(confidence_score > 1, confidence_score / 100, confidence_score) AS quality,
        count(match_id) AS match_count, ((FROM ${as_of_day}) - max(match_date))::INT AS idle_days
    FROM ${kept_players} LEFT JOIN ${player_matches} USING (player_id)
    GROUP BY player_id, confidence_score
)
