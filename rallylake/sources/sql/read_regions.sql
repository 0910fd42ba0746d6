-- Distinct tidied rows with their values as read. Place 1 is the best row of an id.
SELECT
    *,
    CASE
        WHEN country_code_text IN ('USA', 'US', 'UNITED STATES', 'UNITED STATES OF AMERICA') THEN 'USA'
        WHEN country_code_text IN ('CAN', 'CA', 'CANADA') THEN 'CAN'
    END AS country_code,
    CASE WHEN id IS NOT NULL THEN row_number() OVER (
        PARTITION BY id
        ORDER BY
            (region_name IS NOT NULL)::INT + (province_state IS NOT NULL)::INT +
            (country_code_text IS NOT NULL)::INT DESC,
            region_name, province_state, country_code_text
    ) END AS place
FROM (
    SELECT
        id,
        nullif(trim(region_name, ' '), '') AS region_name,
        upper(nullif(trim(province_state, ' '), '')) AS province_state,
        upper(nullif(trim(country_code, ' '), '')) AS country_code_text,
        count(*) AS copies
    FROM regions
    GROUP BY ALL
)
