-- Player data confidence without its free-text limitations.
WITH facts AS (
    SELECT p.player_id, (name IS NOT NULL)::INT + (country IS NOT NULL)::INT AS known, count(side_id) AS n,
        count(point_share) / greatest(n, 1) AS scored, count(resolved_team_id) / greatest(n, 1) AS resolved,
        max(match_date) AS last_match
    FROM ${located_players} p
    LEFT JOIN ${player_matches} USING (player_id)
    LEFT JOIN ${resolve_side_teams} USING (side_id)
    GROUP BY p.player_id, name, country
), registered AS (
    SELECT DISTINCT player_id, true AS is_registered FROM ${kept_registrations}
    WHERE (registration_month IS NULL OR registration_month <= (FROM ${release_day}))
        AND (effective_end_date IS NULL OR effective_end_date >= (FROM ${release_day}))
), scores AS (
    SELECT player_id,
        9 * known + if(is_registered, 15, 7.5) + if(n > 0, 27, 6) + 10 * scored + least(2 * n, 10)
            + if((FROM ${as_of_day}) - last_match <= 90, 8, 0) + 7 * resolved + 1.25 * (known + 1)
            + if(latest_confidence IS NULL, 0, 1.25) AS score,
        (known < 2)::INT + (n > 0 AND resolved < 0.5)::INT AS critical_issues
    FROM facts JOIN ${assessment_trends} USING (player_id) LEFT JOIN registered USING (player_id)
)
SELECT *, CASE
    WHEN critical_issues > 0 OR round(score, 4) < 50 THEN 'CRITICAL'
    WHEN round(score, 4) < 70 THEN 'LOW'
    WHEN round(score, 4) < 85 THEN 'MODERATE'
    ELSE 'HIGH'
END AS band
FROM scores
