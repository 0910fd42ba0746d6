SELECT *, coalesce(fault, if(place = min(place) OVER peers, 'ACCEPTED', 'DUPLICATE_BUSINESS_KEY')) AS verdict
FROM (
    SELECT r.*, CASE
        WHEN r.id IS NULL THEN 'MISSING_PRIMARY_KEY'
        WHEN p.player_id IS NULL OR (batch_id IS NOT NULL AND b.id IS NULL) THEN 'ORPHAN_FOREIGN_KEY'
        WHEN (registration_month_text IS NOT NULL AND registration_month IS NULL)
            OR (effective_end_date_text IS NOT NULL AND effective_end_date IS NULL) THEN 'INVALID_DATE'
        WHEN effective_end_date < registration_month THEN 'INVALID_DATE_RANGE'
    END AS fault
    FROM ${read_registrations} r
    LEFT JOIN ${accepted_players} p ON p.player_id = r.player_id
    LEFT JOIN ${accepted_batches} b ON b.id = batch_id
)
WINDOW peers AS (PARTITION BY id, fault)
