WITH ordered AS (
    SELECT id, team_id, player_id, joined_date, left_date, row_number() OVER (
        PARTITION BY team_id, player_id ORDER BY joined_date NULLS FIRST, left_date NULLS LAST, id
    ) AS n
    FROM ${kept_team_memberships}
    WHERE team_id IS NOT NULL AND player_id IS NOT NULL
)
SELECT a.* EXCLUDE (n), count(*) FILTER (b.n = a.n - 1) > 0 AS overlaps_previous, count(b.n) > 0 AS overlaps_earlier
FROM ordered a
LEFT JOIN ordered b ON a.team_id = b.team_id AND a.player_id = b.player_id AND b.n < a.n
    AND coalesce(b.left_date, DATE 'infinity') >= a.joined_date
GROUP BY ALL
