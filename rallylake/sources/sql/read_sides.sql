-- Distinct tidied rows with their values as read. Place 1 is the best row of an id.
SELECT
    *,
    CASE WHEN id IS NOT NULL THEN row_number() OVER (
        PARTITION BY id
        ORDER BY
            (match_id IS NOT NULL)::INT + (team_number IS NOT NULL)::INT + (team_id IS NOT NULL)::INT +
            (average_team_rating IS NOT NULL)::INT DESC,
            match_id, team_number, team_id, average_team_rating
    ) END AS place
FROM (
    SELECT
        id,
        match_id,
        team_number,
        team_id,
        if(isfinite(average_team_rating), average_team_rating, NULL) AS average_team_rating,
        count(*) AS copies
    FROM match_teams
    GROUP BY ALL
)
