SELECT *, coalesce(fault, if(place = min(place) OVER peers, 'ACCEPTED', 'DUPLICATE_BUSINESS_KEY')) AS verdict
FROM (
    SELECT m.*, winning_number, CASE
        WHEN m.id IS NULL THEN 'MISSING_PRIMARY_KEY'
        WHEN (batch_id IS NOT NULL AND b.id IS NULL) OR (region_id IS NOT NULL AND r.id IS NULL)
            THEN 'ORPHAN_FOREIGN_KEY'
        WHEN match_date_text IS NOT NULL AND match_date IS NULL THEN 'INVALID_DATE'
        WHEN winning_team_id IS NOT NULL AND winning_number IS NULL THEN 'VALUE_OUT_OF_RANGE'
    END AS fault
    FROM ${read_matches} m
    LEFT JOIN ${accepted_batches} b ON b.id = batch_id
    LEFT JOIN ${accepted_regions} r ON r.id = region_id
    LEFT JOIN (
        SELECT match_id, team_id, min(team_number) AS winning_number
        FROM match_teams WHERE team_number IN (1, 2)
        GROUP BY ALL HAVING count(DISTINCT team_number) = 1
    ) ON match_id = m.id AND team_id = winning_team_id
)
WINDOW peers AS (PARTITION BY id, fault)
