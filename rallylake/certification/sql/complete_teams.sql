SELECT team_id, (SELECT count(*) FROM match_teams s WHERE s.team_id = m.team_id) AS sides
FROM team_memberships m
WHERE team_id IS NOT NULL
GROUP BY team_id
HAVING count(DISTINCT player_id) = 2
