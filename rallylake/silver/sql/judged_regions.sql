SELECT *, coalesce(fault, if(place = min(place) OVER peers, 'ACCEPTED', 'DUPLICATE_BUSINESS_KEY')) AS verdict
FROM (
    SELECT *, CASE
        WHEN id IS NULL THEN 'MISSING_PRIMARY_KEY'
        WHEN region_name IS NULL THEN 'MISSING_REQUIRED_COLUMN'
        WHEN country_code IS NULL THEN 'INVALID_DOMAIN_VALUE'
    END AS fault
    FROM ${read_regions}
)
WINDOW peers AS (PARTITION BY id, fault)
