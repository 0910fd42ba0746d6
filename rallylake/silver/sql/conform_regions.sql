SELECT id, verdict, sha256(id::TEXT) AS region_sk, region_name, province_state, country_code AS country
FROM ${accepted_regions}
UNION ALL BY NAME
SELECT id, verdict FROM ${judged_regions} WHERE verdict <> 'ACCEPTED'
