SELECT *, coalesce(fault, if(place = min(place) OVER peers, 'ACCEPTED', 'DUPLICATE_BUSINESS_KEY')) AS verdict
FROM (
    SELECT *, CASE
        WHEN id IS NULL THEN 'MISSING_PRIMARY_KEY'
        WHEN (team_type_text IS NOT NULL AND (team_type IS NULL OR category IS NULL))
            OR (team_division_text IS NOT NULL AND team_division IS NULL)
            OR (team_status_text IS NOT NULL AND team_status IS NULL)
            OR (country_code_text IS NOT NULL AND country_code IS NULL) THEN 'INVALID_DOMAIN_VALUE'
        WHEN (formation_date_text IS NOT NULL AND formation_date IS NULL)
            OR (dissolution_date_text IS NOT NULL AND dissolution_date IS NULL) THEN 'INVALID_DATE'
        WHEN dissolution_date < formation_date THEN 'INVALID_DATE_RANGE'
    END AS fault
    FROM ${read_teams}
)
WINDOW peers AS (PARTITION BY id, fault)
