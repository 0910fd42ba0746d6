-- Each pass rates the matches that are next for all four of their players, and carries the other players along.
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT match_id, player_id, team_number, p.match_date, won, dense_rank() OVER (
        ORDER BY p.match_date, coalesce(batch_sequence, 0), batch_id NULLS FIRST, match_id
    ) AS event_number
    FROM ${player_matches} p JOIN ${kept_matches} m ON m.id = match_id LEFT JOIN ${kept_batches} b ON b.id = batch_id
), seats AS MATERIALIZED (
    SELECT *, 32 * avg(
        CASE WHEN played < 10 THEN 1.5 WHEN played < 25 THEN 1.25 WHEN played < 75 THEN 1 ELSE 0.8 END
    ) OVER (PARTITION BY match_id) AS k_factor
    FROM (SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY event_number) - 1 AS played FROM numbered)
), passes (player_id, played, rating, rated_match, pre_rating, expected, delta) AS (
    SELECT DISTINCT player_id, 0::BIGINT, 1500::DOUBLE, NULL::BIGINT, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE
    FROM seats
    UNION ALL
    SELECT player_id, played + due::INT, if(due, least(greatest(rating + change, 1000), 3000), rating),
        if(due, match_id, NULL), rating, chance, change
    FROM (
        SELECT player_id, played, rating, match_id, count(*) OVER court = 4 AS due,
            avg(if(team_number = 2, rating, NULL)) OVER court - avg(if(team_number = 1, rating, NULL)) OVER court
                AS gap,
            1 / (1 + pow(10, if(team_number = 1, gap, -gap) / 400)) AS chance,
            k_factor * (won::INT - chance) AS change
        FROM passes JOIN seats USING (player_id, played)
        WINDOW court AS (PARTITION BY match_id)
    )
)
SELECT match_id, s.player_id, match_date, event_number, won, pre_rating, expected, k_factor, delta,
    rating AS post_rating
FROM seats s JOIN passes p ON p.player_id = s.player_id AND rated_match = match_id
