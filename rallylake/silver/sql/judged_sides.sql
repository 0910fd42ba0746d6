SELECT *, coalesce(fault, if(place = min(place) OVER peers, 'ACCEPTED', 'DUPLICATE_BUSINESS_KEY')) AS verdict
FROM (
    SELECT s.*, CASE
        WHEN s.id IS NULL THEN 'MISSING_PRIMARY_KEY'
        WHEN m.id IS NULL OR t.id IS NULL THEN 'ORPHAN_FOREIGN_KEY'
        WHEN team_number IS NULL THEN 'MISSING_REQUIRED_COLUMN'
        WHEN team_number NOT IN (1, 2) THEN 'VALUE_OUT_OF_RANGE'
    END AS fault
    FROM ${read_sides} s
    LEFT JOIN ${accepted_matches} m ON m.id = match_id
    LEFT JOIN ${accepted_teams} t ON t.id = team_id
)
WINDOW peers AS (PARTITION BY id, fault)
