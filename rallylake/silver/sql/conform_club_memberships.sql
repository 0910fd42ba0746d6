SELECT id, verdict, club_id, player_id, (coalesce(left_date, release_date) - joined_date)::INT AS duration_days,
    ((joined_date IS NULL OR joined_date <= release_date) AND (left_date IS NULL OR left_date >= release_date)) IS TRUE
        AS is_current,
    joined_date IS NOT NULL AND lag(id) OVER periods IS NOT NULL
        AND (lag(left_date) OVER periods < joined_date) IS NOT TRUE AS overlaps_previous
FROM (SELECT *, (FROM ${conformed_release_day}) AS release_date FROM ${accepted_club_memberships})
WINDOW periods AS (PARTITION BY club_id, player_id ORDER BY joined_date NULLS FIRST, left_date NULLS LAST, id)
UNION ALL BY NAME
SELECT id, verdict FROM ${judged_club_memberships} WHERE verdict <> 'ACCEPTED'
