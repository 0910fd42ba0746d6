SELECT *, coalesce(fault, if(place = min(place) OVER peers, 'ACCEPTED', 'DUPLICATE_BUSINESS_KEY')) AS verdict
FROM (
    SELECT c.*, coalesce(c.country_code, r.country_code) AS country, CASE
        WHEN club_id IS NULL THEN 'MISSING_PRIMARY_KEY'
        WHEN club_name IS NULL THEN 'MISSING_REQUIRED_COLUMN'
        WHEN r.id IS NULL THEN 'ORPHAN_FOREIGN_KEY'
        WHEN c.country_code_text IS NOT NULL AND c.country_code IS NULL THEN 'INVALID_DOMAIN_VALUE'
        WHEN (open_date_text IS NOT NULL AND open_date IS NULL)
            OR (close_date_text IS NOT NULL AND close_date IS NULL) THEN 'INVALID_DATE'
        WHEN close_date < open_date THEN 'INVALID_DATE_RANGE'
    END AS fault
    FROM ${read_clubs} c LEFT JOIN ${accepted_regions} r ON r.id = region_id
)
WINDOW peers AS (PARTITION BY club_id, fault)
