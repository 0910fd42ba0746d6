SELECT s.*, resolved_team_id, attributable FROM ${match_sides} s JOIN ${resolve_side_teams} USING (side_id)
