-- Distinct tidied rows with their values as read. Place 1 is the best row of an id.
SELECT
    *,
    CASE
        WHEN registration_month_text SIMILAR TO '\d{4}-\d\d(-\d\d)?' AND registration_month_text >= '0001'
        THEN try_cast(left(registration_month_text || '-01', 10) AS DATE)
    END AS registration_month,
    CASE
        WHEN effective_end_date_text SIMILAR TO '\d{4}-\d\d-\d\d' AND effective_end_date_text >= '0001'
        THEN try_cast(effective_end_date_text AS DATE)
    END AS effective_end_date,
    CASE WHEN id IS NOT NULL THEN row_number() OVER (
        PARTITION BY id
        ORDER BY
            (player_id IS NOT NULL)::INT + (batch_id IS NOT NULL)::INT +
            (registration_month_text IS NOT NULL)::INT + (effective_end_date_text IS NOT NULL)::INT +
            (registration_source IS NOT NULL)::INT DESC,
            player_id, batch_id, registration_month_text, effective_end_date_text, registration_source
    ) END AS place
FROM (
    SELECT
        id,
        player_id,
        batch_id,
        nullif(trim(registration_month, ' '), '') AS registration_month_text,
        nullif(trim(effective_end_date, ' '), '') AS effective_end_date_text,
        upper(nullif(trim(registration_source, ' '), '')) AS registration_source,
        count(*) AS copies
    FROM player_registrations
    GROUP BY ALL
)
