SELECT *, coalesce(fault, if(place = min(place) OVER peers, 'ACCEPTED', 'DUPLICATE_BUSINESS_KEY')) AS verdict
FROM (
    SELECT a.*, CASE
        WHEN a.id IS NULL THEN 'MISSING_PRIMARY_KEY'
        WHEN p.player_id IS NULL OR (batch_id IS NOT NULL AND b.id IS NULL) THEN 'ORPHAN_FOREIGN_KEY'
        WHEN assessment_date_text IS NOT NULL AND assessment_date IS NULL THEN 'INVALID_DATE'
        WHEN assessment_date > (FROM ${conformed_release_day}) THEN 'INVALID_DATE_RANGE'
        WHEN (assessment_value_text IS NOT NULL AND assessment_value IS NULL)
            OR (confidence_score_text IS NOT NULL AND a.confidence_score IS NULL) THEN 'INVALID_DATA_TYPE'
    END AS fault
    FROM ${read_assessments} a
    LEFT JOIN ${accepted_players} p ON p.player_id = a.player_id
    LEFT JOIN ${accepted_batches} b ON b.id = batch_id
)
WINDOW peers AS (PARTITION BY id, fault)
