-- The key of every raw row of every source.
SELECT 'regions' AS source_table, id AS source_key FROM regions
UNION ALL SELECT 'monthly_batches', id FROM monthly_batches
UNION ALL SELECT 'player_master', player_id FROM player_master
UNION ALL SELECT 'player_registrations', id FROM player_registrations
UNION ALL SELECT 'player_assessment_history', id FROM player_assessment_history
UNION ALL SELECT 'club_memberships', id FROM club_memberships
UNION ALL SELECT 'teams', id FROM teams
UNION ALL SELECT 'team_memberships', id FROM team_memberships
UNION ALL SELECT 'match_records', id FROM match_records
UNION ALL SELECT 'match_teams', id FROM match_teams
UNION ALL SELECT 'match_team_players', id FROM match_team_players
UNION ALL SELECT 'match_games', id FROM match_games
