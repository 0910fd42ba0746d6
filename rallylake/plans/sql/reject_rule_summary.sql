SELECT job, verdict, count(*) AS failed_rows, 100 * count(*) / source_rows AS failure_pct,
    coalesce(array_to_string((list(source_key ORDER BY source_key) FILTER (source_key IS NOT NULL))[:10], ','), '')
        AS sample_keys
FROM ${all_verdicts} JOIN ${build_silver_layer} USING (job)
WHERE verdict <> 'ACCEPTED'
GROUP BY job, verdict, source_rows
