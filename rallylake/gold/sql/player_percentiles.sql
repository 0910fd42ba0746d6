WITH measured AS (
    SELECT p.player_id, country, unnest(range(8)) AS measure, round(unnest([
        r.rating, momentum, uncertainty, consistency, f.above_expectation, f.schedule_strength,
        coalesce(t.win_rate, f.weighted_win_rate),
        coalesce(0.6 * f.game_win_rate + 0.4 * f.avg_point_share, f.game_win_rate, f.avg_point_share)
    ]), 8) AS amount
    FROM ${located_players} p
    JOIN ${current_ratings} r USING (player_id)
    JOIN ${player_development} USING (player_id)
    JOIN ${rating_reliability} USING (player_id)
    JOIN ${player_consistency} c USING (player_id)
    JOIN ${player_form_features} f USING (player_id)
    JOIN ${player_form_features} t USING (player_id)
    WHERE player_status = 'ACTIVE' AND country IS NOT NULL
        AND c.evidence_window = 'career' AND f.evidence_window = 'career' AND t.evidence_window = 'trailing_90'
), placed AS (
    SELECT *, CASE
        WHEN amount IS NULL THEN NULL
        WHEN count(DISTINCT amount) OVER peers = 1 THEN 100
        ELSE 100 * (dense_rank() OVER (peers ORDER BY amount) - 1) / (count(DISTINCT amount) OVER peers - 1)
    END AS pct
    FROM measured
    WINDOW peers AS (PARTITION BY country, measure)
)
SELECT player_id, country, pcts[1] AS rating_pct, pcts[2] AS momentum_pct, pcts[3] AS headroom_pct,
    pcts[4] AS consistency_pct, pcts[5] AS expectation_pct, pcts[6] AS schedule_pct, pcts[7] AS form_pct,
    pcts[8] AS games_pct
FROM (SELECT player_id, country, list(pct ORDER BY measure) AS pcts FROM placed GROUP BY ALL)
