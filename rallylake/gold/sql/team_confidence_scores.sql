-- Team data confidence without its free-text limitations.
WITH facts AS (
    SELECT t.id AS team_id, team_status, list_count([category, country_code, team_status]) AS known,
        count(side_id) AS own, count(point_share) / greatest(own, 1) AS scored,
        count(expected) / greatest(own, 1) AS rated,
        count(*) FILTER (resolved_team_id = t.id) / greatest(own, 1) AS resolved
    FROM ${kept_teams} t LEFT JOIN ${resolved_sides} s ON s.team_id = t.id
    GROUP BY t.id, category, country_code, team_status
), rosters AS (
    SELECT team_id, bool_or(overlaps_previous) AS tangled, count(DISTINCT player_id) FILTER (
        (joined_date IS NULL OR joined_date <= (FROM ${release_day}))
            AND (left_date IS NULL OR left_date >= (FROM ${release_day}))
    ) AS members
    FROM ${membership_overlaps}
    GROUP BY team_id
), volumes AS (
    SELECT team_id, max(match_count) FILTER (evidence_window = 'career') AS n,
        max(match_count) FILTER (evidence_window = 'trailing_90') AS recent
    FROM ${team_form_features}
    GROUP BY team_id
)
SELECT team_id,
    7.25 * known + if(team_status IS NULL, 0, 1.25)
        + CASE WHEN members = 2 AND tangled THEN 9 WHEN members = 2 THEN 15 WHEN members > 0 THEN 6 ELSE 0 END
        + if(own > 0, 12, 0) + 10 * scored + 15 * rated + least(2 * n, 10) + if(recent > 0, 8, 0) + 7 * resolved
            AS score,
    (known < 3)::INT + (coalesce(members, 0) = 0)::INT + (n > 0 AND resolved < 0.5)::INT AS critical_issues,
    CASE
        WHEN critical_issues > 0 OR round(score, 4) < 50 THEN 'CRITICAL'
        WHEN round(score, 4) < 70 THEN 'LOW'
        WHEN round(score, 4) < 85 THEN 'MODERATE'
        ELSE 'HIGH'
    END AS band
FROM facts JOIN volumes USING (team_id) LEFT JOIN rosters USING (team_id)
