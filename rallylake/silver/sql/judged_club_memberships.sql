SELECT *, coalesce(fault, if(place = min(place) OVER peers, 'ACCEPTED', 'DUPLICATE_BUSINESS_KEY')) AS verdict
FROM (
    SELECT m.*, CASE
        WHEN id IS NULL THEN 'MISSING_PRIMARY_KEY'
        WHEN p.player_id IS NULL OR c.club_id IS NULL THEN 'ORPHAN_FOREIGN_KEY'
        WHEN (joined_date_text IS NOT NULL AND joined_date IS NULL)
            OR (left_date_text IS NOT NULL AND left_date IS NULL) THEN 'INVALID_DATE'
        WHEN left_date < joined_date THEN 'INVALID_DATE_RANGE'
    END AS fault
    FROM ${read_club_memberships} m
    LEFT JOIN ${accepted_players} p ON p.player_id = m.player_id
    LEFT JOIN ${accepted_clubs} c ON c.club_id = m.club_id
)
WINDOW peers AS (PARTITION BY id, fault)
