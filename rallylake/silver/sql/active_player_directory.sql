SELECT player_id, name, nullif(trim(regexp_replace(name, '[ \t\r\n]+', ' ', 'g'), ' '), '') AS plain_name,
    country, gender, rating, region_name,
    (SELECT count(DISTINCT team_id) FROM ${current_memberships} m WHERE m.player_id = p.player_id) AS current_teams
FROM ${located_players} p
WHERE player_status = 'ACTIVE'
