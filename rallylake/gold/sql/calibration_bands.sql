SELECT b.split_name, band, count(match_id) AS row_count, avg(probability) AS mean_probability,
    avg(side_one_won::INT) AS win_rate, mean_probability - win_rate AS gap
FROM (
    SELECT unnest(['train', 'validation']) AS split_name, *
    FROM (VALUES
        ('00_20', 0, 0.2), ('20_40', 0.2, 0.4), ('40_60', 0.4, 0.6), ('60_80', 0.6, 0.8), ('80_100', 0.8, 2)
    ) bands (band, low, high)
) b
LEFT JOIN ${baseline_predictions} p ON p.split_name = b.split_name AND probability >= low AND probability < high
GROUP BY b.split_name, band
