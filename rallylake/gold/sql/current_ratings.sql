SELECT *, rating - source_rating AS source_difference,
    row_number() OVER (ORDER BY round(rating, 8) DESC, player_id) AS overall_rank
FROM (
    SELECT p.player_id, coalesce(h.rating, 1500) AS rating, coalesce(match_count, 0) AS match_count,
        coalesce(wins, 0) AS wins, coalesce(losses, 0) AS losses, rating_date AS last_match_date,
        p.rating AS source_rating
    FROM ${kept_players} p LEFT JOIN ${rating_history} h ON h.player_id = p.player_id AND is_current
)
