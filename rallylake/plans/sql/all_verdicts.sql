-- The verdict on every distinct row of every entity.
SELECT 'conform_regions' AS job, id AS source_key, verdict, copies FROM ${judged_regions}
UNION ALL SELECT 'conform_batches', id, verdict, copies FROM ${judged_batches}
UNION ALL SELECT 'conform_players', player_id, verdict, copies FROM ${judged_players}
UNION ALL SELECT 'conform_registrations', id, verdict, copies FROM ${judged_registrations}
UNION ALL SELECT 'conform_assessments', id, verdict, copies FROM ${judged_assessments}
UNION ALL SELECT 'conform_clubs', club_id, verdict, copies FROM ${judged_clubs}
UNION ALL SELECT 'conform_club_memberships', id, verdict, copies FROM ${judged_club_memberships}
UNION ALL SELECT 'conform_teams', id, verdict, copies FROM ${judged_teams}
UNION ALL SELECT 'conform_team_memberships', id, verdict, copies FROM ${judged_team_memberships}
UNION ALL SELECT 'conform_matches', id, verdict, copies FROM ${judged_matches}
UNION ALL SELECT 'conform_match_sides', id, verdict, copies FROM ${judged_sides}
UNION ALL SELECT 'conform_match_players', id, verdict, copies FROM ${judged_slots}
UNION ALL SELECT 'conform_match_games', id, verdict, copies FROM ${judged_games}
