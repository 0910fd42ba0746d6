-- Distinct tidied rows with their values as read. Place 1 is the best row of an id.
SELECT
    *,
    CASE WHEN id IS NOT NULL THEN row_number() OVER (
        PARTITION BY id
        ORDER BY
            (match_id IS NOT NULL)::INT + (game_number IS NOT NULL)::INT + (team_one_score IS NOT NULL)::INT +
            (team_two_score IS NOT NULL)::INT + (winning_team_number IS NOT NULL)::INT +
            (target_score IS NOT NULL)::INT + (win_by IS NOT NULL)::INT +
            (actual_team_one_score_share IS NOT NULL)::INT DESC,
            match_id, game_number, team_one_score, team_two_score, winning_team_number, target_score, win_by,
            actual_team_one_score_share
    ) END AS place
FROM (
    SELECT
        id,
        match_id,
        game_number,
        team_one_score,
        team_two_score,
        winning_team_number,
        target_score,
        win_by,
        if(isfinite(actual_team_one_score_share), actual_team_one_score_share, NULL) AS actual_team_one_score_share,
        count(*) AS copies
    FROM match_games
    GROUP BY ALL
)
