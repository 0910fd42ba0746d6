SELECT id, verdict, category, if(team_type IN ('COMPETITIVE', 'AD_HOC'), team_type, NULL) AS identity_type,
    country_code AS country, team_status, team_status = 'ACTIVE' AS active,
    ((FROM ${conformed_release_day}) - formation_date)::INT AS age_days
FROM ${accepted_teams}
UNION ALL BY NAME
SELECT id, verdict FROM ${judged_teams} WHERE verdict <> 'ACCEPTED'
