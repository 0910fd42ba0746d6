-- Distinct tidied rows with their values as read. Place 1 is the best row of an id.
SELECT
    *,
    CASE
        WHEN assessment_date_text SIMILAR TO '\d{4}-\d\d-\d\d' AND assessment_date_text >= '0001'
        THEN try_cast(assessment_date_text AS DATE)
    END AS assessment_date,
    CASE
        WHEN assessment_value_text SIMILAR TO '-?\d{1,15}(\.\d+)?' THEN try_cast(assessment_value_text AS DOUBLE)
    END AS assessment_value,
    CASE
        WHEN confidence_score_text SIMILAR TO '-?\d{1,15}(\.\d+)?' THEN try_cast(confidence_score_text AS DOUBLE)
    END AS confidence_score,
    CASE WHEN id IS NOT NULL THEN row_number() OVER (
        PARTITION BY id
        ORDER BY
            (player_id IS NOT NULL)::INT + (batch_id IS NOT NULL)::INT + (assessment_date_text IS NOT NULL)::INT
            + (assessment_type IS NOT NULL)::INT + (assessment_value_text IS NOT NULL)::INT +
            (confidence_score_text IS NOT NULL)::INT DESC,
            player_id, batch_id, assessment_date_text, assessment_type, assessment_value_text,
            confidence_score_text
    ) END AS place
FROM (
    SELECT
        id,
        player_id,
        batch_id,
        nullif(trim(assessment_date, ' '), '') AS assessment_date_text,
        upper(nullif(trim(assessment_type, ' '), '')) AS assessment_type,
        nullif(trim(assessment_value, ' '), '') AS assessment_value_text,
        nullif(trim(confidence_score, ' '), '') AS confidence_score_text,
        count(*) AS copies
    FROM player_assessment_history
    GROUP BY ALL
)
