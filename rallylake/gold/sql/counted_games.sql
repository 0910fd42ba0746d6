SELECT * FROM ${kept_games}
WHERE winning_team_number IS NULL
    OR (winning_team_number = 1 AND team_one_score > team_two_score)
    OR (winning_team_number = 2 AND team_two_score > team_one_score)
