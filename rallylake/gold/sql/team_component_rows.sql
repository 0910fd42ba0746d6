-- The non-null components of each team, one per row.
SELECT * FROM (
    SELECT team_id, confidence, unnest([1, 2, 3, 4]) AS slot,
        unnest(['partnership', 'player_strength', 'prediction', 'confidence']) AS component,
        unnest([partnership, player_strength, prediction, confidence]) AS part
    FROM ${team_score_components}
)
WHERE part IS NOT NULL
