SELECT id, verdict, player_id, batch_id, assessment_date, assessment_type, assessment_value, confidence_score
FROM ${accepted_assessments}
UNION ALL BY NAME
SELECT id, verdict FROM ${judged_assessments} WHERE verdict <> 'ACCEPTED'
