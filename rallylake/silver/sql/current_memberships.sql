SELECT * FROM ${kept_team_memberships}
WHERE (joined_date IS NULL OR joined_date <= (FROM ${release_day}))
    AND (left_date IS NULL OR left_date >= (FROM ${release_day}))
