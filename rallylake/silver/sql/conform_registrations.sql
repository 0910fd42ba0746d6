SELECT id, verdict, player_id, registration_month AS start_date, effective_end_date AS end_date,
    if(end_date < release_date, 'INACTIVE', 'ACTIVE') AS status,
    ((start_date IS NULL OR start_date <= release_date) AND (end_date IS NULL OR end_date >= release_date)) IS TRUE
        AS is_current,
    (release_date - start_date)::INT AS duration_days,
    row_number() OVER (PARTITION BY player_id ORDER BY registration_month NULLS FIRST, id) AS registration_number
FROM (SELECT *, (FROM ${conformed_release_day}) AS release_date FROM ${accepted_registrations})
UNION ALL BY NAME
SELECT id, verdict FROM ${judged_registrations} WHERE verdict <> 'ACCEPTED'
