WITH parts AS (
    SELECT p.*, score AS confidence, (
        SELECT sum(part * weight) / sum(weight)
        FROM (VALUES (expectation_pct, 0.35), (games_pct, 0.25), (form_pct, 0.25), (schedule_pct, 0.15))
            t (part, weight)
        WHERE part IS NOT NULL
    ) AS performance, 0.5 * momentum_pct + 0.3 * headroom_pct + 0.2 * score AS potential
    FROM ${player_percentiles} p JOIN ${player_confidence_scores} USING (player_id)
), components AS (
    SELECT *, unnest(['performance', 'rating_strength', 'consistency', 'development', 'confidence']) AS component,
        unnest([performance, rating_pct, consistency_pct, momentum_pct, confidence]) AS part,
        unnest([0.35, 0.30, 0.15, 0.10, 0.10]) AS weight
    FROM parts
)
SELECT player_id, country, confidence, performance, sum(part * weight) / sum(weight) AS raw_score,
    raw_score * (0.5 + confidence / 200) AS current_score, potential,
        round(potential, 4) >= 75 AS development_candidate,
    array_to_string(list(component ORDER BY round(part, 4) DESC, component)[:3], ',') AS strengths
FROM components
WHERE part IS NOT NULL
GROUP BY player_id, country, confidence, performance, potential
