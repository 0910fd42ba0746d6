-- Distinct tidied rows with their values as read. Place 1 is the best row of an id.
SELECT
    *,
    CASE
        WHEN joined_date_text SIMILAR TO '\d{4}-\d\d-\d\d' AND joined_date_text >= '0001'
        THEN try_cast(joined_date_text AS DATE)
    END AS joined_date,
    CASE
        WHEN left_date_text SIMILAR TO '\d{4}-\d\d-\d\d' AND left_date_text >= '0001'
        THEN try_cast(left_date_text AS DATE)
    END AS left_date,
    CASE WHEN id IS NOT NULL THEN row_number() OVER (
        PARTITION BY id
        ORDER BY
            (club_id IS NOT NULL)::INT + (player_id IS NOT NULL)::INT + (joined_date_text IS NOT NULL)::INT +
            (left_date_text IS NOT NULL)::INT DESC,
            club_id, player_id, joined_date_text, left_date_text
    ) END AS place
FROM (
    SELECT
        id,
        club_id,
        player_id,
        nullif(trim(joined_date, ' '), '') AS joined_date_text,
        nullif(trim(left_date, ' '), '') AS left_date_text,
        count(*) AS copies
    FROM club_memberships
    GROUP BY ALL
)
