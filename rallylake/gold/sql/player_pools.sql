WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT a.player_id, b.player_id AS neighbour
    FROM ${player_matches} a JOIN ${player_matches} b USING (match_id)
), reached (player_id, origin) AS (
    SELECT player_id, player_id FROM links GROUP BY player_id HAVING player_id = min(neighbour)
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (player_id)
), pools AS (
    SELECT player_id, min(origin) AS pool_id FROM reached GROUP BY ALL
)
SELECT player_id, pool_id, pool_players, pool_matches
FROM pools JOIN (
    SELECT pool_id, count(DISTINCT player_id) AS pool_players, count(DISTINCT match_id) AS pool_matches
    FROM pools JOIN ${player_matches} USING (player_id) GROUP BY ALL
) USING (pool_id)
