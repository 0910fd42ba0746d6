WITH chances AS (
    SELECT unnest([team_one_id, team_two_id]) AS team_id, unnest([probability, 1 - probability]) AS chance
    FROM ${baseline_predictions}
), measured AS (
    SELECT e.team_id, e.country, category,
        50 * p.shrunk_win_rate + 30 * least(greatest(coalesce(0.5 + synergy, 0), 0), 1)
            + 20 * least(p.duration_days / 365, 1) AS bond,
        list_avg([a.current_score, b.current_score]) AS strength,
        (SELECT avg(chance) FROM chances c WHERE c.team_id = e.team_id) AS forecast,
        reliability, score, list_avg([a.confidence, b.confidence]) AS trust,
        (SELECT avg(r.confidence) FROM ${resolve_side_teams} r WHERE resolved_team_id = e.team_id) AS attribution
    FROM ${team_eligibility} e
    JOIN ${team_form_features} f ON f.team_id = e.team_id AND evidence_window = 'career'
    JOIN ${team_confidence_scores} d ON d.team_id = e.team_id
    LEFT JOIN ${partnership_effectiveness} p ON p.team_id = e.team_id
    LEFT JOIN ${player_scorecards} a ON a.player_id = e.player_one
    LEFT JOIN ${player_scorecards} b ON b.player_id = e.player_two
)
SELECT team_id,
    CASE WHEN count(*) OVER peers = 1 THEN 100 WHEN bond IS NOT NULL
        THEN 100 * percent_rank() OVER (peers ORDER BY round(bond, 8) NULLS FIRST) END AS partnership,
    CASE WHEN count(*) OVER peers = 1 THEN 100 WHEN strength IS NOT NULL
        THEN 100 * percent_rank() OVER (peers ORDER BY round(strength, 8) NULLS FIRST) END AS player_strength,
    CASE WHEN count(*) OVER peers = 1 THEN 100 WHEN forecast IS NOT NULL
        THEN 100 * percent_rank() OVER (peers ORDER BY round(forecast, 8) NULLS FIRST) END AS prediction,
    list_sum([0.30 * reliability, 0.25 * trust, 0.25 * score, 0.20 * attribution])
        / (0.55 + if(trust IS NULL, 0, 0.25) + if(attribution IS NULL, 0, 0.20)) AS confidence
FROM measured
WINDOW peers AS (PARTITION BY country, category)
