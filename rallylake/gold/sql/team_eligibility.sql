WITH living AS (
    SELECT id AS team_id, country_code AS country, category
    FROM ${kept_teams}
    WHERE country_code IS NOT NULL AND category IS NOT NULL
        AND (formation_date > (FROM ${as_of_day})) IS NOT TRUE
        AND (dissolution_date <= (FROM ${as_of_day})) IS NOT TRUE
        AND (formation_date IS NOT NULL OR dissolution_date IS NOT NULL OR team_status = 'ACTIVE')
), rosters AS (
    SELECT team_id, list_sort(list(DISTINCT player_id)) AS players, bool_or(overlaps_previous) AS tangled
    FROM ${membership_overlaps}
    WHERE (joined_date IS NULL OR joined_date <= (FROM ${as_of_day}))
        AND (left_date IS NULL OR left_date >= (FROM ${as_of_day}))
    GROUP BY team_id
), known AS (
    SELECT player_id, band NOT IN ('LOW', 'MODERATE') AS settled
    FROM ${located_players} JOIN ${rating_reliability} USING (player_id)
    WHERE player_status = 'ACTIVE' AND country IS NOT NULL
)
SELECT l.*, coalesce(len(players), 0) AS member_count, players[1] AS player_one, players[2] AS player_two,
    tangled IS TRUE AS has_overlap,
    CASE
        WHEN match_count = 0 THEN 'NONE'
        WHEN match_count < 3 OR (a.settled AND b.settled) IS NOT TRUE THEN 'LIMITED'
        ELSE 'SUFFICIENT'
    END AS evidence,
    nullif(concat_ws(',',
        if(member_count <> 2, 'INVALID_MEMBERSHIP_COUNT', NULL), if(has_overlap, 'AMBIGUOUS_TEAM_COMPOSITION', NULL),
        if(a.player_id IS NULL OR b.player_id IS NULL, 'UNKNOWN_PLAYER', NULL),
        if(evidence = 'NONE', 'NO_VALID_TEAM_ID', NULL)
    ), '') AS reasons,
    CASE WHEN reasons IS NOT NULL THEN 'INELIGIBLE' WHEN evidence = 'LIMITED' THEN 'REVIEW_REQUIRED' ELSE 'ELIGIBLE' END
        AS eligibility
FROM living l
JOIN ${team_form_features} USING (team_id)
LEFT JOIN rosters USING (team_id)
LEFT JOIN known a ON a.player_id = players[1]
LEFT JOIN known b ON b.player_id = players[2]
WHERE evidence_window = 'career'
