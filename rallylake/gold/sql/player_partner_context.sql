SELECT player_id, evidence_window, count(match_id) AS match_count, count(DISTINCT partner_id) AS partner_count,
    list_max(map_values(histogram(partner_id))) / match_count AS main_partner_share,
    CASE WHEN partner_count >= 2 THEN avg(won::INT) * least(1, partner_count / 3) END AS partner_adjusted
FROM ${player_window_matches}
GROUP BY player_id, evidence_window
