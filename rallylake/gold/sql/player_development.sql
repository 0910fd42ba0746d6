WITH progress AS (
    SELECT player_id,
        arg_min(rating, age) - arg_max(rating, age) FILTER (age <= 90) AS change_90,
        arg_min(rating, age) - arg_max(rating, age) FILTER (age <= 180) AS change_180,
        CASE WHEN count(*) >= 2 THEN arg_min(rating, age) - arg_max(rating, age) END AS change_total,
        CASE WHEN count(*) FILTER (age <= 180) >= 2 THEN 30 * regr_slope(rating, -age) FILTER (age <= 180) END
            AS rating_slope,
        arg_min(match_count, age) - arg_min(match_count, age) FILTER (age >= 180) AS experience_growth
    FROM (SELECT *, (FROM ${as_of_day}) - rating_date AS age FROM ${rating_history})
    GROUP BY player_id
), tenure AS (
    SELECT player_id, (FROM ${as_of_day}) - min(registration_month) AS days
    FROM ${kept_registrations} GROUP BY player_id
)
SELECT player_id, change_90, change_180, change_total, rating_slope, experience_growth,
    if(days < 0, 0, days)::INT AS days_registered,
    40 * least(greatest(coalesce(change_180 / 100, 0), 0), 1)
        + 25 * least(greatest(coalesce(value_change, 0), 0), 1)
        + 20 * least(greatest(coalesce(confidence_change / 0.5, 0), 0), 1)
        + 15 * least(greatest(coalesce(experience_growth / 10, 0), 0), 1) AS momentum
FROM ${assessment_trends} LEFT JOIN progress USING (player_id) LEFT JOIN tenure USING (player_id)
