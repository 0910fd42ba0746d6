-- Distinct tidied rows with their values as read. Place 1 is the best row of an id.
SELECT
    *,
    CASE WHEN id IS NOT NULL THEN row_number() OVER (
        PARTITION BY id
        ORDER BY
            (match_team_id IS NOT NULL)::INT + (player_id IS NOT NULL)::INT + (player_position IS NOT NULL)::INT
            + (player_rating_at_match IS NOT NULL)::INT DESC,
            match_team_id, player_id, player_position, player_rating_at_match
    ) END AS place
FROM (
    SELECT
        id,
        match_team_id,
        player_id,
        player_position,
        if(isfinite(player_rating_at_match), player_rating_at_match, NULL) AS player_rating_at_match,
        count(*) AS copies
    FROM match_team_players
    GROUP BY ALL
)
