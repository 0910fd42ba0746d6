WITH sides AS (
    SELECT m.id AS match_id, list_sort(list(coalesce(team_number, 0))) = [1, 2] AS two_sides,
        bool_and(len(players) = 2) AND len(list_distinct(flatten(list(players)))) = 4 AS four_players,
        list(DISTINCT team_number) FILTER (team_id = winning_team_id AND team_number IN (1, 2)) AS named
    FROM ${kept_matches} m JOIN ${side_players} s ON s.match_id = m.id
    WHERE len(players) > 0
    GROUP BY m.id
), games AS (
    SELECT match_id, count(*) FILTER (winning_team_number = 1) AS one, count(*) FILTER (winning_team_number = 2) AS two
    FROM ${counted_games} GROUP BY ALL
), judged AS (
    SELECT m.id AS match_id, if(len(named) = 1, named[1], NULL) AS stated,
        CASE WHEN one > two THEN 1 WHEN two > one THEN 2 END AS by_games,
        CASE
            WHEN match_date IS NULL THEN 'NO_DATE'
            WHEN two_sides IS NOT TRUE THEN 'BAD_SIDES'
            WHEN NOT four_players THEN 'BAD_PLAYERS'
            WHEN g.match_id IS NULL THEN 'NO_GAMES'
            WHEN coalesce(stated, by_games) IS NULL THEN 'NO_WINNER'
            WHEN stated <> by_games THEN 'WINNER_CONFLICT'
            ELSE 'PLAYED'
        END AS status
    FROM ${kept_matches} m LEFT JOIN sides s ON s.match_id = m.id LEFT JOIN games g ON g.match_id = m.id
)
SELECT match_id, status, if(status = 'PLAYED', coalesce(stated, by_games), NULL) AS winner,
    if(status = 'PLAYED', stated IS NOT NULL, NULL) AS winner_stated
FROM judged
