SELECT player_id, evidence_window, count(match_id) AS match_count, stddev_pop(point_share) AS share_stddev,
    list_avg(list_sort(list(point_share))[:ceil(count(point_share) / 4)::BIGINT]) AS worst_quartile,
    CASE WHEN match_count >= 5 THEN
        45 * avg(won::INT) + 35 * least(greatest(coalesce(1 - share_stddev / 0.25, 0), 0), 1)
            + 20 * least(greatest(coalesce(worst_quartile, 0), 0), 1)
    END AS consistency,
    CASE WHEN match_count = 0 THEN 'NONE' WHEN match_count < 5 THEN 'LIMITED' ELSE 'SUFFICIENT' END AS evidence
FROM ${player_window_matches}
GROUP BY player_id, evidence_window
