-- Distinct tidied rows with their values as read. Place 1 is the best row of an id.
SELECT
    *,
    CASE
        WHEN batch_month_text SIMILAR TO '\d{4}-\d\d(-\d\d)?' AND batch_month_text >= '0001'
        THEN try_cast(left(batch_month_text || '-01', 10) AS DATE)
    END AS batch_month,
    CASE WHEN id IS NOT NULL THEN row_number() OVER (
        PARTITION BY id
        ORDER BY
            (batch_month_text IS NOT NULL)::INT + (batch_sequence IS NOT NULL)::INT +
            (batch_type IS NOT NULL)::INT + (batch_status IS NOT NULL)::INT DESC,
            batch_month_text, batch_sequence, batch_type, batch_status
    ) END AS place
FROM (
    SELECT
        id,
        nullif(trim(batch_month, ' '), '') AS batch_month_text,
        batch_sequence,
        upper(nullif(trim(batch_type, ' '), '')) AS batch_type,
        upper(nullif(trim(batch_status, ' '), '')) AS batch_status,
        count(*) AS copies
    FROM monthly_batches
    GROUP BY ALL
)
