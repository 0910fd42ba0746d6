SELECT player_id, p.verdict, name, coalesce(p.country_code, r.country_code) AS country, gender, dominant_hand, rating,
    player_status = 'ACTIVE' AS active,
    (year(release_date) - year(birth_date)
        - (strftime(release_date, '%m-%d') < strftime(birth_date, '%m-%d'))::INT)::INT AS age_years,
    CASE
        WHEN age_years >= 65 THEN 'AGE_65_PLUS'
        WHEN age_years >= 50 THEN 'AGE_50_64'
        WHEN age_years >= 35 THEN 'AGE_35_49'
        WHEN age_years >= 18 THEN 'AGE_18_34'
        WHEN age_years < 18 THEN 'UNDER_18'
    END AS age_group
FROM (SELECT *, (FROM ${conformed_release_day}) AS release_date FROM ${accepted_players}) p
LEFT JOIN ${accepted_regions} r ON r.id = home_region_id
UNION ALL BY NAME
SELECT player_id, verdict FROM ${judged_players} WHERE verdict <> 'ACCEPTED'
