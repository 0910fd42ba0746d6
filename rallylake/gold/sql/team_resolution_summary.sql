SELECT method, count(side_id) AS side_count, count(*) FILTER (attributable) AS attributable_sides,
    count(DISTINCT resolved_team_id) AS team_count,
    coalesce(100 * count(side_id) / nullif(sum(count(side_id)) OVER (), 0), 0) AS side_pct,
    coalesce(100 * sum(count(resolved_team_id)) OVER () / nullif(sum(count(side_id)) OVER (), 0), 0) AS resolved_pct
FROM unnest(['DIRECT_VALID_TEAM_ID', 'ACTIVE_MEMBERSHIP_PAIR', 'UNIQUE_HISTORICAL_PAIR', 'AMBIGUOUS', 'UNRESOLVED'])
    methods (method)
LEFT JOIN ${resolve_side_teams} USING (method)
GROUP BY method
