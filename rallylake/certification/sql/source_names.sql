SELECT unnest([
    'regions', 'monthly_batches', 'player_master', 'player_registrations', 'player_assessment_history',
    'club_memberships', 'teams', 'team_memberships', 'match_records', 'match_teams', 'match_team_players', 'match_games'
]) AS source_table
