-- Distinct tidied rows with their values as read. Place 1 is the best row of an id.
SELECT
    *,
    CASE
        WHEN team_type_text IN ('COMPETITIVE') THEN 'COMPETITIVE'
        WHEN team_type_text IN ('AD_HOC', 'AD HOC') THEN 'AD_HOC'
        WHEN team_type_text IN ('MENS', 'MENS_DOUBLES') THEN 'MENS'
        WHEN team_type_text IN ('WOMENS', 'WOMENS_DOUBLES') THEN 'WOMENS'
        WHEN team_type_text IN ('MIXED', 'MIXED_DOUBLES') THEN 'MIXED'
        WHEN team_type_text IN ('OPEN', 'OPEN_DOUBLES') THEN 'OPEN'
    END AS team_type,
    CASE
        WHEN team_division_text IN ('MENS', 'MENS_DOUBLES') THEN 'MENS'
        WHEN team_division_text IN ('WOMENS', 'WOMENS_DOUBLES') THEN 'WOMENS'
        WHEN team_division_text IN ('MIXED', 'MIXED_DOUBLES') THEN 'MIXED'
        WHEN team_division_text IN ('OPEN', 'OPEN_DOUBLES') THEN 'OPEN'
    END AS team_division,
    CASE
        WHEN team_status_text IN ('ACTIVE') THEN 'ACTIVE'
        WHEN team_status_text IN ('INACTIVE', 'DORMANT') THEN 'INACTIVE'
        WHEN team_status_text IN ('DISSOLVED', 'RETIRED') THEN 'DISSOLVED'
    END AS team_status,
    CASE
        WHEN country_code_text IN ('USA', 'US', 'UNITED STATES', 'UNITED STATES OF AMERICA') THEN 'USA'
        WHEN country_code_text IN ('CAN', 'CA', 'CANADA') THEN 'CAN'
    END AS country_code,
    CASE
        WHEN formation_date_text SIMILAR TO '\d{4}-\d\d-\d\d' AND formation_date_text >= '0001'
        THEN try_cast(formation_date_text AS DATE)
    END AS formation_date,
    CASE
        WHEN dissolution_date_text SIMILAR TO '\d{4}-\d\d-\d\d' AND dissolution_date_text >= '0001'
        THEN try_cast(dissolution_date_text AS DATE)
    END AS dissolution_date,
    CASE
        WHEN team_division_text IS NOT NULL THEN team_division
        WHEN team_type NOT IN ('COMPETITIVE', 'AD_HOC') THEN team_type
    END AS category,
    CASE WHEN id IS NOT NULL THEN row_number() OVER (
        PARTITION BY id
        ORDER BY
            (team_type_text IS NOT NULL)::INT + (team_division_text IS NOT NULL)::INT +
            (team_status_text IS NOT NULL)::INT + (country_code_text IS NOT NULL)::INT +
            (formation_date_text IS NOT NULL)::INT + (dissolution_date_text IS NOT NULL)::INT DESC,
            team_type_text, team_division_text, team_status_text, country_code_text, formation_date_text,
            dissolution_date_text
    ) END AS place
FROM (
    SELECT
        id,
        upper(nullif(trim(team_type, ' '), '')) AS team_type_text,
        upper(nullif(trim(team_division, ' '), '')) AS team_division_text,
        upper(nullif(trim(team_status, ' '), '')) AS team_status_text,
        upper(nullif(trim(country_code, ' '), '')) AS country_code_text,
        nullif(trim(formation_date, ' '), '') AS formation_date_text,
        nullif(trim(dissolution_date, ' '), '') AS dissolution_date_text,
        count(*) AS copies
    FROM teams
    GROUP BY ALL
)
