-- Distinct tidied rows with their values as read. Place 1 is the best row of an id.
SELECT
    *,
    CASE
        WHEN match_date_text SIMILAR TO '\d{4}-\d\d-\d\d' AND match_date_text >= '0001'
        THEN try_cast(match_date_text AS DATE)
    END AS match_date,
    CASE WHEN id IS NOT NULL THEN row_number() OVER (
        PARTITION BY id
        ORDER BY
            (match_date_text IS NOT NULL)::INT + (region_id IS NOT NULL)::INT + (match_type IS NOT NULL)::INT +
            (court_type IS NOT NULL)::INT + (match_format IS NOT NULL)::INT + (winning_team_id IS NOT NULL)::INT
            + (batch_id IS NOT NULL)::INT DESC,
            match_date_text, region_id, match_type, court_type, match_format, winning_team_id, batch_id
    ) END AS place
FROM (
    SELECT
        id,
        nullif(trim(match_date, ' '), '') AS match_date_text,
        region_id,
        upper(nullif(trim(match_type, ' '), '')) AS match_type,
        upper(nullif(trim(court_type, ' '), '')) AS court_type,
        upper(nullif(trim(match_format, ' '), '')) AS match_format,
        winning_team_id,
        batch_id,
        count(*) AS copies
    FROM match_records
    GROUP BY ALL
)
