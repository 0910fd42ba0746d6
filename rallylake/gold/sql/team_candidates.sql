SELECT team_id, country, category, row_number() OVER ladder AS team_rank,
    CASE WHEN team_rank = 1 THEN 'PRIMARY' WHEN team_rank <= 3 THEN 'ALTERNATE' ELSE 'WATCHLIST' END AS tier,
    eligibility, final_score, confidence
FROM ${team_scorecards}
WHERE eligibility IN ('ELIGIBLE', 'REVIEW_REQUIRED')
WINDOW ladder AS (PARTITION BY country, category
    ORDER BY round(final_score, 4) DESC, round(confidence, 4) DESC, team_id)
QUALIFY team_rank <= 6
