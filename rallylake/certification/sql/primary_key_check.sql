SELECT source_table, coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (source_key IS NULL), 0)::BIGINT AS null_key_rows,
    count(*) FILTER (repeated) AS duplicate_keys,
    coalesce(sum(n) FILTER (repeated), 0)::BIGINT AS duplicate_rows,
    coalesce(array_to_string((list(source_key ORDER BY source_key) FILTER (repeated))[:10], ','), '') AS sample_keys,
    if(null_key_rows > 0 OR duplicate_keys > 0, 'FAIL', 'PASS') AS status
FROM ${source_names}
LEFT JOIN (
    SELECT source_table, source_key, count(*) AS n, count(source_key) > 1 AS repeated FROM ${source_keys} GROUP BY ALL
) USING (source_table)
GROUP BY source_table
