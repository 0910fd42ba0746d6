SELECT *, coalesce(fault, if(place = min(place) OVER peers, 'ACCEPTED', 'DUPLICATE_BUSINESS_KEY')) AS verdict
FROM (
    SELECT g.*, CASE
        WHEN g.id IS NULL THEN 'MISSING_PRIMARY_KEY'
        WHEN m.id IS NULL THEN 'ORPHAN_FOREIGN_KEY'
        WHEN game_number IS NULL THEN 'MISSING_REQUIRED_COLUMN'
        WHEN game_number < 1 THEN 'VALUE_OUT_OF_RANGE'
        WHEN team_one_score IS NULL THEN 'MISSING_REQUIRED_COLUMN'
        WHEN team_one_score < 0 THEN 'VALUE_OUT_OF_RANGE'
        WHEN team_two_score IS NULL THEN 'MISSING_REQUIRED_COLUMN'
        WHEN team_two_score < 0 THEN 'VALUE_OUT_OF_RANGE'
        WHEN winning_team_number IS NULL THEN 'MISSING_REQUIRED_COLUMN'
        WHEN winning_team_number NOT IN (1, 2) THEN 'VALUE_OUT_OF_RANGE'
        WHEN winning_team_number = 1 AND team_one_score <= team_two_score THEN 'GAME_SCORE_WINNER_MISMATCH'
        WHEN winning_team_number = 2 AND team_two_score <= team_one_score THEN 'GAME_SCORE_WINNER_MISMATCH'
        WHEN target_score < 0 OR win_by < 0
            OR abs(actual_team_one_score_share - team_one_score / (team_one_score::BIGINT + team_two_score)) > 1e-4
            THEN 'VALUE_OUT_OF_RANGE'
    END AS fault
    FROM ${read_games} g LEFT JOIN ${accepted_matches} m ON m.id = match_id
)
WINDOW peers AS (PARTITION BY id, fault)
