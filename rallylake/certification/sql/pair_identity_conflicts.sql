SELECT a.player_id AS player_one, b.player_id AS player_two, count(DISTINCT team_id) AS team_count,
    min(team_id) AS first_team_id, max(team_id) AS last_team_id
FROM team_memberships a JOIN team_memberships b USING (team_id)
WHERE a.player_id < b.player_id
GROUP BY ALL
HAVING count(DISTINCT team_id) > 1
