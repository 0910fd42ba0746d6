SELECT id, verdict, match_date, match_type, region_id, batch_id, winning_number AS winner,
    winning_number IS NOT NULL AS completed
FROM ${accepted_matches}
UNION ALL BY NAME
SELECT id, verdict FROM ${judged_matches} WHERE verdict <> 'ACCEPTED'
