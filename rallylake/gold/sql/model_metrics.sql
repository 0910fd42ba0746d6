WITH scored AS (
    SELECT *, least(greatest(probability, 1e-15), 1 - 1e-15) AS p FROM ${baseline_predictions}
), measured AS (
    SELECT split_name, count(*) AS matches, avg(correct::INT) AS accuracy,
        coalesce(avg(side_one_won::INT) FILTER (predicted_winner = 1), 0) AS precision_score,
        coalesce(avg((predicted_winner = 1)::INT) FILTER (side_one_won), 0) AS recall_score,
        coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score,
        avg(-ln(if(side_one_won, p, 1 - p))) AS log_loss, avg(pow(p - side_one_won::INT, 2)) AS brier_score
    FROM scored
    GROUP BY split_name
), midranks AS (
    SELECT *, rank() OVER (PARTITION BY split_name ORDER BY round(p, 10))
        + (count(*) OVER (PARTITION BY split_name, round(p, 10)) - 1) / 2 AS midrank
    FROM scored
), ranked AS (
    SELECT split_name, (avg(midrank) FILTER (side_one_won) - (count(*) FILTER (side_one_won) + 1) / 2)
        / nullif(count(*) FILTER (NOT side_one_won), 0) AS roc_auc
    FROM midranks
    GROUP BY split_name
)
SELECT split_name, coalesce(matches, 0) AS row_count, * EXCLUDE (split_name, matches)
FROM unnest(['train', 'validation']) splits (split_name)
LEFT JOIN measured USING (split_name)
LEFT JOIN ranked USING (split_name)
