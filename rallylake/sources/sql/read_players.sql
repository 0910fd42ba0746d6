-- Distinct tidied rows with their values as read. Place 1 is the best row of an id.
SELECT
    *,
    CASE
        WHEN birth_date_text SIMILAR TO '\d{4}-\d\d-\d\d' AND birth_date_text >= '0001'
        THEN try_cast(birth_date_text AS DATE)
    END AS birth_date,
    CASE
        WHEN gender_text IN ('M', 'MALE') THEN 'M'
        WHEN gender_text IN ('F', 'FEMALE') THEN 'F'
    END AS gender,
    CASE
        WHEN dominant_hand_text IN ('LEFT', 'L') THEN 'LEFT'
        WHEN dominant_hand_text IN ('RIGHT', 'R') THEN 'RIGHT'
        WHEN dominant_hand_text IN ('AMBIDEXTROUS', 'BOTH') THEN 'AMBIDEXTROUS'
    END AS dominant_hand,
    CASE
        WHEN country_code_text IN ('USA', 'US', 'UNITED STATES', 'UNITED STATES OF AMERICA') THEN 'USA'
        WHEN country_code_text IN ('CAN', 'CA', 'CANADA') THEN 'CAN'
    END AS country_code,
    CASE
        WHEN rating_text SIMILAR TO '-?\d{1,15}(\.\d+)?' THEN try_cast(rating_text AS DOUBLE)
    END AS rating,
    CASE
        WHEN player_status_text IN ('ACTIVE', 'TRUE', 'T', 'YES', 'Y', '1') THEN 'ACTIVE'
        WHEN player_status_text IN ('INACTIVE', 'FALSE', 'F', 'NO', 'N', '0') THEN 'INACTIVE'
    END AS player_status,
    coalesce(display_name, first_name || ' ' || last_name, first_name, last_name) AS name,
    CASE WHEN player_id IS NOT NULL THEN row_number() OVER (
        PARTITION BY player_id
        ORDER BY
            (first_name IS NOT NULL)::INT + (last_name IS NOT NULL)::INT + (display_name IS NOT NULL)::INT +
            (birth_date_text IS NOT NULL)::INT + (gender_text IS NOT NULL)::INT +
            (dominant_hand_text IS NOT NULL)::INT + (home_region_id IS NOT NULL)::INT +
            (country_code_text IS NOT NULL)::INT + (rating_text IS NOT NULL)::INT +
            (confidence_score IS NOT NULL)::INT + (player_status_text IS NOT NULL)::INT DESC,
            first_name, last_name, display_name, birth_date_text, gender_text, dominant_hand_text,
            home_region_id, country_code_text, rating_text, confidence_score, player_status_text
    ) END AS place
FROM (
    SELECT
        player_id,
        nullif(trim(first_name, ' '), '') AS first_name,
        nullif(trim(last_name, ' '), '') AS last_name,
        nullif(trim(display_name, ' '), '') AS display_name,
        nullif(trim(birth_date, ' '), '') AS birth_date_text,
        upper(nullif(trim(gender, ' '), '')) AS gender_text,
        upper(nullif(trim(dominant_hand, ' '), '')) AS dominant_hand_text,
        home_region_id,
        upper(nullif(trim(country_code, ' '), '')) AS country_code_text,
        nullif(trim(rating, ' '), '') AS rating_text,
        if(isfinite(confidence_score), confidence_score, NULL) AS confidence_score,
        upper(nullif(trim(player_status, ' '), '')) AS player_status_text,
        count(*) AS copies
    FROM player_master
    GROUP BY ALL
)
