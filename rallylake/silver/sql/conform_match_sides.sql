SELECT s.id, s.verdict, match_id, team_id, team_number, average_team_rating AS team_rating, match_date,
    team_number = winning_number AS won, count(*) OVER (PARTITION BY match_id) <> 2 AS side_count_warning
FROM ${accepted_sides} s JOIN ${accepted_matches} m ON m.id = match_id
UNION ALL BY NAME
SELECT id, verdict FROM ${judged_sides} WHERE verdict <> 'ACCEPTED'
