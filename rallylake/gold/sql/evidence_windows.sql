SELECT evidence_window, coalesce((FROM ${as_of_day}) - days, DATE '-infinity') AS first_day
FROM (VALUES ('career', NULL), ('trailing_365', 365), ('trailing_180', 180), ('trailing_90', 90))
    w (evidence_window, days)
