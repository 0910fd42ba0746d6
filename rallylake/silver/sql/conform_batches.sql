SELECT id, verdict, batch_month AS batch_date, year(batch_month)::INT AS batch_year,
    quarter(batch_month)::INT AS batch_quarter, batch_sequence, batch_type, batch_status
FROM ${accepted_batches}
UNION ALL BY NAME
SELECT id, verdict FROM ${judged_batches} WHERE verdict <> 'ACCEPTED'
