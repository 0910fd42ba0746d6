WITH measured (rule, pillar, amount, threshold) AS (
    SELECT 'active_rate', 'POPULATION', sum(copies) FILTER (player_status_text = 'ACTIVE') / sum(copies), 0.6::DOUBLE
    FROM ${read_players}
    UNION ALL SELECT 'team_depth', 'TEAMS', count(*), 0 FROM ${candidate_team_depth} WHERE viable_teams BETWEEN 1 AND 9
    UNION ALL
    SELECT 'idle_rate', 'COMPETITION',
        sum(copies) FILTER (NOT EXISTS (FROM match_team_players x WHERE x.player_id = p.player_id)) / sum(copies), 0.35
    FROM ${read_players} p WHERE player_status_text = 'ACTIVE'
    UNION ALL
    SELECT 'team_evidence', 'COMPETITION', count(team_id), 1
    FROM (SELECT team_id FROM match_teams GROUP BY ALL HAVING count(*) >= 3)
    UNION ALL
    SELECT 'rating_coverage', 'RATINGS', sum(copies) FILTER (rating_text IS NOT NULL) / sum(copies), 0.7
    FROM ${read_players}
    UNION ALL
    SELECT 'confidence_coverage', 'RATINGS', sum(copies) FILTER (confidence_score IS NOT NULL) / sum(copies), 0.5
    FROM ${read_players}
    UNION ALL SELECT 'assessment_history', 'RATINGS', count(*), 1 FROM ${followed_players}
)
SELECT rule, pillar, coalesce(amount, 0) AS observed, threshold,
    if(if(rule IN ('team_depth', 'idle_rate'), observed <= threshold, observed >= threshold), 'PASS', 'FAIL') AS status
FROM measured
