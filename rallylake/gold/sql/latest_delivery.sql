SELECT m.id AS match_id
FROM ${kept_matches} m JOIN ${kept_batches} b ON b.id = m.batch_id
WHERE batch_month = (FROM ${release_day})
