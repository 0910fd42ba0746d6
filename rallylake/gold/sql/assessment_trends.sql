WITH aged AS (
    SELECT *, (FROM ${as_of_day}) - assessment_date AS age FROM ${kept_assessments}
), gathered AS (
    SELECT player_id, count(*) FILTER (age <= 180) AS recent,
        last(a ORDER BY assessment_date, id) AS newest,
        first(a ORDER BY assessment_date, id) FILTER (age <= 180) AS oldest,
        CASE WHEN count(DISTINCT age) FILTER (age <= 180 AND assessment_value IS NOT NULL) >= 2
            THEN 30 * regr_slope(assessment_value, -age) FILTER (age <= 180)
        END AS value_slope
    FROM aged a WHERE age >= 0
    GROUP BY player_id
)
SELECT player_id, coalesce(recent, 0) AS recent_count, newest.assessment_value AS latest_value,
    newest.confidence_score AS latest_confidence, latest_value - oldest.assessment_value AS value_change,
    latest_confidence - oldest.confidence_score AS confidence_change, value_slope
FROM ${kept_players} LEFT JOIN gathered USING (player_id)
