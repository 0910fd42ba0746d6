-- Recommendation explanations without their free-text sentence.
SELECT team_id, status, alternative_team_id, stability,
    array_to_string(list_reverse(ascending)[:3], ',') AS strongest, array_to_string(ascending[:2], ',') AS weakest,
    CASE WHEN round(confidence, 4) >= 80 THEN 'HIGH' WHEN round(confidence, 4) >= 60 THEN 'MODERATE' ELSE 'LOW' END
        AS confidence_band,
    'PENDING_REVIEW' AS review_status
FROM ${team_recommendations}
JOIN (SELECT DISTINCT team_id, stability FROM ${selection_sensitivity}) USING (team_id)
JOIN (
    SELECT team_id, confidence, list(component ORDER BY round(part, 4), component) AS ascending
    FROM ${team_component_rows} GROUP BY ALL
) USING (team_id)
