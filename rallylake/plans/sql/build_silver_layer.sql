SELECT job, coalesce(sum(copies), 0)::BIGINT AS source_rows, source_rows - count(verdict) AS exact_duplicates,
    count(*) FILTER (verdict = 'ACCEPTED') AS accepted_rows,
    count(*) FILTER (verdict = 'DUPLICATE_BUSINESS_KEY') AS key_duplicates,
    count(verdict) - accepted_rows - key_duplicates AS rejected_rows, 0::BIGINT AS difference
FROM (
    SELECT 'conform_' || unnest([
        'batches', 'regions', 'players', 'registrations', 'assessments', 'clubs', 'club_memberships', 'teams',
        'team_memberships', 'matches', 'match_sides', 'match_players', 'match_games'
    ]) AS job
)
LEFT JOIN ${all_verdicts} USING (job)
GROUP BY job
