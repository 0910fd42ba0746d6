SELECT p.*, coalesce(p.country_code, r.country_code) AS country, region_name
FROM ${kept_players} p LEFT JOIN ${kept_regions} r ON r.id = home_region_id
