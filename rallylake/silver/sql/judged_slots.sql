WITH checked AS (
    SELECT x.*, match_id, team_id, CASE
        WHEN x.id IS NULL THEN 'MISSING_PRIMARY_KEY'
        WHEN s.id IS NULL OR p.player_id IS NULL THEN 'ORPHAN_FOREIGN_KEY'
        WHEN player_position NOT IN (1, 2) THEN 'INVALID_DOMAIN_VALUE'
    END AS fault
    FROM ${read_slots} x
    LEFT JOIN ${accepted_sides} s ON s.id = match_team_id
    LEFT JOIN ${accepted_players} p ON p.player_id = x.player_id
), deduplicated AS (
    SELECT * REPLACE (coalesce(fault, if(place > min(place) OVER peers, 'DUPLICATE_BUSINESS_KEY', NULL)) AS fault)
    FROM checked
    WINDOW peers AS (PARTITION BY id, fault)
)
SELECT *, CASE
    WHEN fault IS NOT NULL THEN fault
    WHEN count(*) OVER (PARTITION BY fault, match_team_id, player_id) > 1 THEN 'INVALID_PARTICIPANT_CARDINALITY'
    WHEN count(DISTINCT match_team_id) OVER (PARTITION BY fault, match_id, player_id) > 1
        THEN 'PLAYER_ON_BOTH_MATCH_SIDES'
    ELSE 'ACCEPTED'
END AS verdict
FROM deduplicated
