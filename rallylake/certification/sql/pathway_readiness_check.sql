WITH countries AS (
    SELECT sum(copies) AS rated, sum(copies) FILTER (confidence_score IS NOT NULL) AS selectable
    FROM ${read_players}
    WHERE country_code_text IN ('USA', 'CAN') AND rating_text IS NOT NULL
    GROUP BY country_code_text
), measured (rule, observed) AS (
    SELECT 'ranking', count(*) FROM countries WHERE rated BETWEEN 1 AND 24
    UNION ALL SELECT 'player_selection', count(*) FROM countries WHERE selectable BETWEEN 1 AND 6
    UNION ALL SELECT 'team_selection', count(*)
    FROM ${candidate_team_depth} WHERE is_target AND candidate_teams IN (1, 2)
    UNION ALL SELECT 'tournament', count(*) FROM ${candidate_team_depth} WHERE is_target AND active_teams IN (1, 2)
    UNION ALL SELECT 'partnership', count(*) FROM ${complete_teams} WHERE sides >= 2
    UNION ALL SELECT 'development', count(*) FROM ${followed_players}
)
SELECT *, if(
    CASE rule WHEN 'partnership' THEN observed >= 5 WHEN 'development' THEN observed >= 1 ELSE observed = 0 END,
    'PASS', 'FAIL'
) AS status
FROM measured
