WITH scenarios AS (
    SELECT scenario, unnest([1, 2, 3, 4]) AS slot, unnest(weights) AS weight
    FROM (VALUES
        ('BALANCED', [35, 30, 20, 15]), ('PERFORMANCE_HEAVY', [45, 20, 25, 10]), ('RATING_HEAVY', [15, 50, 20, 15]),
        ('RECENT_FORM_HEAVY', [20, 15, 50, 15]), ('CONFIDENCE_CONSERVATIVE', [15, 15, 20, 50]),
        ('DEVELOPMENT_ORIENTED', [15, 45, 10, 30])
    ) t (scenario, weights)
), scored AS (
    SELECT team_id, country, category, s.confidence, scenario,
        weighted_avg(part, weight) * (0.5 + s.confidence / 200) - penalty AS scenario_score
    FROM ${team_scorecards} s JOIN ${team_component_rows} USING (team_id) JOIN scenarios USING (slot)
    WHERE eligibility = 'ELIGIBLE'
    GROUP BY team_id, country, category, s.confidence, scenario, penalty
), ranked AS (
    SELECT team_id, scenario, scenario_score, row_number() OVER (
        PARTITION BY scenario, country, category
        ORDER BY round(scenario_score, 4) DESC, round(confidence, 4) DESC, team_id
    ) AS scenario_rank
    FROM scored
)
SELECT *,
    CASE
        WHEN scenario_rank = 1 THEN 'PRIMARY' WHEN scenario_rank <= 3 THEN 'ALTERNATE'
        WHEN scenario_rank <= 6 THEN 'WATCHLIST' ELSE 'RANKED_CANDIDATE'
    END AS scenario_status,
    max(scenario_rank) OVER team - min(scenario_rank) OVER team AS rank_range,
    avg((scenario_rank = 1)::INT) OVER team AS primary_share,
    50 * primary_share + 50 * (1 - rank_range / 5) AS stability
FROM ranked
WINDOW team AS (PARTITION BY team_id)
