WITH ranked AS (
    SELECT team_id, country, category, final_score, row_number() OVER (
        PARTITION BY country, category ORDER BY round(final_score, 4) DESC, round(confidence, 4) DESC, team_id
    ) AS team_rank
    FROM ${team_scorecards}
    WHERE eligibility = 'ELIGIBLE'
)
SELECT t.*,
    CASE
        WHEN t.team_rank = 1 THEN 'PRIMARY' WHEN t.team_rank <= 3 THEN 'ALTERNATE'
        WHEN t.team_rank <= 6 THEN 'WATCHLIST' ELSE 'RANKED_CANDIDATE'
    END AS status,
    if(round(p.final_score, 4) = round(t.final_score, 4), 0, p.final_score - t.final_score) AS gap_to_primary,
    a.team_id AS alternative_team_id,
    if(round(a.final_score, 4) = round(t.final_score, 4), 0, abs(a.final_score - t.final_score)) AS alternative_gap,
    count(*) OVER (PARTITION BY t.country, t.category) < 6 AS shortfall
FROM ranked t
JOIN ranked p ON p.country = t.country AND p.category = t.category AND p.team_rank = 1
LEFT JOIN ranked a ON a.country = t.country AND a.category = t.category
    AND a.team_rank = if(t.team_rank = 1, 2, t.team_rank - 1)
