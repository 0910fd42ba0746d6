SELECT *, coalesce(fault, if(place = min(place) OVER peers, 'ACCEPTED', 'DUPLICATE_BUSINESS_KEY')) AS verdict
FROM (
    SELECT *, CASE
        WHEN id IS NULL THEN 'MISSING_PRIMARY_KEY'
        WHEN batch_month_text IS NOT NULL AND batch_month IS NULL THEN 'INVALID_DATE'
        WHEN batch_sequence < 0 THEN 'VALUE_OUT_OF_RANGE'
    END AS fault
    FROM ${read_batches}
)
WINDOW peers AS (PARTITION BY id, fault)
