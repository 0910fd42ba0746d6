SELECT m.id AS match_id, min(team_number) AS winner
FROM ${kept_matches} m JOIN ${kept_sides} s ON s.match_id = m.id AND team_id = winning_team_id
WHERE team_number IN (1, 2)
GROUP BY m.id
HAVING count(DISTINCT team_number) = 1
