-- Distinct tidied rows with their values as read. Place 1 is the best row of an id.
SELECT
    *,
    CASE
        WHEN country_code_text IN ('USA', 'US', 'UNITED STATES', 'UNITED STATES OF AMERICA') THEN 'USA'
        WHEN country_code_text IN ('CAN', 'CA', 'CANADA') THEN 'CAN'
    END AS country_code,
    CASE
        WHEN open_date_text SIMILAR TO '\d{4}-\d\d-\d\d' AND open_date_text >= '0001'
        THEN try_cast(open_date_text AS DATE)
    END AS open_date,
    CASE
        WHEN close_date_text SIMILAR TO '\d{4}-\d\d-\d\d' AND close_date_text >= '0001'
        THEN try_cast(close_date_text AS DATE)
    END AS close_date,
    CASE WHEN club_id IS NOT NULL THEN row_number() OVER (
        PARTITION BY club_id
        ORDER BY
            (club_name IS NOT NULL)::INT + (region_id IS NOT NULL)::INT + (country_code_text IS NOT NULL)::INT +
            (open_date_text IS NOT NULL)::INT + (close_date_text IS NOT NULL)::INT DESC,
            club_name, region_id, country_code_text, open_date_text, close_date_text
    ) END AS place
FROM (
    SELECT
        club_id,
        nullif(trim(club_name, ' '), '') AS club_name,
        region_id,
        upper(nullif(trim(country_code, ' '), '')) AS country_code_text,
        nullif(trim(open_date, ' '), '') AS open_date_text,
        nullif(trim(close_date, ' '), '') AS close_date_text,
        count(*) AS copies
    FROM club_memberships
    GROUP BY ALL
)
