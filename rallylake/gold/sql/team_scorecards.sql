WITH blended AS (
    SELECT team_id, confidence, weighted_avg(part, [35, 30, 20, 15][slot]) AS raw_score,
        coalesce(string_agg(component, ',' ORDER BY slot) FILTER (round(part, 4) >= 70), '') AS strengths
    FROM ${team_component_rows}
    GROUP BY team_id, confidence
), attributed AS (
    SELECT DISTINCT resolved_team_id AS team_id, attributable FROM ${resolve_side_teams} WHERE attributable
)
SELECT team_id, country, category, eligibility, confidence, raw_score,
    least(40, if(has_overlap, 15, 0) + if(evidence = 'LIMITED', 10, 0) + if(evidence = 'NONE', 20, 0)
        + if(round(confidence, 4) < 60, 10, 0)
        + if(member_count = 2 AND NOT has_overlap AND evidence <> 'NONE' AND attributable, 0, 15))::DOUBLE AS penalty,
    raw_score * (0.5 + confidence / 200) - penalty AS final_score, strengths
FROM ${team_eligibility} JOIN blended USING (team_id) LEFT JOIN attributed USING (team_id)
