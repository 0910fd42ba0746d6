SELECT country_code_text AS country_code, team_division_text AS team_division, count(DISTINCT id) AS active_teams,
    coalesce(sum(copies) FILTER (team_id IS NOT NULL), 0)::BIGINT AS viable_teams,
    coalesce(sum(copies) FILTER (sides >= 3), 0)::BIGINT AS candidate_teams,
    country_code_text IN ('USA', 'CAN')
        AND team_division_text IN ('MENS_DOUBLES', 'WOMENS_DOUBLES', 'MIXED_DOUBLES') AS is_target
FROM ${read_teams} LEFT JOIN ${complete_teams} ON team_id = id
WHERE team_status_text = 'ACTIVE' AND id IS NOT NULL AND country_code_text IS NOT NULL
    AND team_division_text IS NOT NULL
GROUP BY country_code_text, team_division_text
