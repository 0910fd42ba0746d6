SELECT *, coalesce(fault, if(place = min(place) OVER peers, 'ACCEPTED', 'DUPLICATE_BUSINESS_KEY')) AS verdict
FROM (
    SELECT p.*, CASE
        WHEN player_id IS NULL THEN 'MISSING_PRIMARY_KEY'
        WHEN birth_date_text IS NOT NULL AND birth_date IS NULL THEN 'INVALID_DATE'
        WHEN birth_date > (FROM ${conformed_release_day}) THEN 'INVALID_DATE_RANGE'
        WHEN home_region_id IS NOT NULL AND r.id IS NULL THEN 'ORPHAN_FOREIGN_KEY'
        WHEN (gender_text IS NOT NULL AND gender IS NULL)
            OR (dominant_hand_text IS NOT NULL AND dominant_hand IS NULL)
            OR (p.country_code_text IS NOT NULL AND p.country_code IS NULL AND home_region_id IS NULL)
            THEN 'INVALID_DOMAIN_VALUE'
        WHEN rating_text IS NOT NULL AND rating IS NULL THEN 'INVALID_DATA_TYPE'
    END AS fault
    FROM ${read_players} p LEFT JOIN ${accepted_regions} r ON r.id = home_region_id
)
WINDOW peers AS (PARTITION BY player_id, fault)
