WITH objects (object_name, row_count, min_key, max_key) AS (
    SELECT 'conform_batches', count(*), min(id), max(id) FROM ${accepted_batches}
    UNION ALL SELECT 'conform_regions', count(*), min(id), max(id) FROM ${accepted_regions}
    UNION ALL SELECT 'conform_players', count(*), min(player_id), max(player_id) FROM ${accepted_players}
    UNION ALL SELECT 'conform_registrations', count(*), min(id), max(id) FROM ${accepted_registrations}
    UNION ALL SELECT 'conform_assessments', count(*), min(id), max(id) FROM ${accepted_assessments}
    UNION ALL SELECT 'conform_clubs', count(*), min(club_id), max(club_id) FROM ${accepted_clubs}
    UNION ALL SELECT 'conform_club_memberships', count(*), min(id), max(id) FROM ${accepted_club_memberships}
    UNION ALL SELECT 'conform_teams', count(*), min(id), max(id) FROM ${accepted_teams}
    UNION ALL SELECT 'conform_team_memberships', count(*), min(id), max(id) FROM ${accepted_team_memberships}
    UNION ALL SELECT 'conform_matches', count(*), min(id), max(id) FROM ${accepted_matches}
    UNION ALL SELECT 'conform_match_sides', count(*), min(id), max(id) FROM ${accepted_sides}
    UNION ALL SELECT 'conform_match_players', count(*), min(id), max(id) FROM ${accepted_slots}
    UNION ALL SELECT 'conform_match_games', count(*), min(id), max(id) FROM ${accepted_games}
    UNION ALL SELECT 'active_player_directory', count(*), min(player_id), max(player_id) FROM ${active_player_directory}
    UNION ALL SELECT 'team_rosters', count(*), min(team_id), max(team_id) FROM ${team_rosters}
    UNION ALL SELECT 'match_results', count(*), min(match_id), max(match_id) FROM ${match_results}
    UNION ALL SELECT 'player_match_history', count(*), min(slot_id), max(slot_id) FROM ${player_match_history}
    UNION ALL SELECT 'current_memberships', count(*), min(id), max(id) FROM ${current_memberships}
)
SELECT object_name, if(object_name LIKE 'conform%', 'TABLE', 'VIEW') AS object_type, row_count, min_key, max_key,
    if(object_type = 'TABLE', row_count, NULL) AS catalog_rows
FROM objects
