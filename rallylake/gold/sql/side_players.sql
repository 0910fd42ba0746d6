SELECT s.*, list_sort(list_distinct(list(x.player_id))) AS players
FROM ${kept_sides} s LEFT JOIN ${kept_slots} x ON x.match_team_id = s.id
GROUP BY ALL
