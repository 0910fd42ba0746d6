WITH entries AS (
    SELECT player_id, country, r.rating, match_count,
        unnest(['OVERALL_CURRENT', 'OVERALL_DEVELOPMENT', 'GENDER_CURRENT_' || gender, 'GENDER_DEVELOPMENT_' || gender])
            AS ranking_group,
        unnest([current_score, potential, current_score, potential]) AS score
    FROM ${player_scorecards} JOIN ${kept_players} USING (player_id) JOIN ${current_ratings} r USING (player_id)
)
SELECT ranking_group, player_id, country, score, row_number() OVER ladder AS player_rank,
    dense_rank() OVER (PARTITION BY country, ranking_group ORDER BY round(score, 4) DESC) AS score_rank,
    if(round(score, 4) = round(lead(score) OVER ladder, 4), 0, score - lead(score) OVER ladder) AS gap_to_next,
    player_rank <= 25 AS top_25
FROM entries
WHERE ranking_group IS NOT NULL
WINDOW ladder AS (
    PARTITION BY country, ranking_group
    ORDER BY round(score, 4) DESC, round(rating, 8) DESC, match_count DESC, player_id
)
