SELECT record_hash, id, count(*) AS copies, if(id IS NULL, NULL, count(*) OVER (PARTITION BY id)) AS versions
FROM (
    SELECT id, sha256(array_to_string(list_transform(
        [id::TEXT, player_id::TEXT, batch_id::TEXT, assessment_date, assessment_type, assessment_value,
            confidence_score],
        lambda part: coalesce(part, '__NULL__')
    ), '||')) AS record_hash
    FROM player_assessment_history
)
GROUP BY record_hash, id
