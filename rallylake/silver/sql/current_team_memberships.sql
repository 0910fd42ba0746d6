SELECT id AS membership_id, team_id, player_id,
    CASE player_position WHEN 1 THEN 'LEFT' WHEN 2 THEN 'RIGHT' END AS court_side, joined_date, left_date
FROM ${current_memberships}
