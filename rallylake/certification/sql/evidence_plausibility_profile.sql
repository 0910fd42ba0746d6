WITH matches AS (
    SELECT s.*, region_id FROM ${match_sides} s JOIN ${kept_matches} m ON m.id = match_id WHERE team_number = 1
), meetings AS (
    SELECT own.player_id, count(*) AS meetings
    FROM ${player_matches} own
    JOIN ${player_matches} other ON other.match_id = own.match_id AND other.team_number <> own.team_number
    GROUP BY own.player_id, other.player_id
), players AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS namesakes,
        (SELECT count(*) FROM ${player_matches} m WHERE m.player_id = p.player_id) AS played,
        (SELECT max(meetings) FROM meetings m WHERE m.player_id = p.player_id) AS most
    FROM ${kept_players} p
)
SELECT 'monthly_variation' AS metric, count(*) AS evaluated, stddev_pop(n) / avg(n) AS observed
FROM (SELECT count(*) AS n FROM matches GROUP BY date_trunc('month', match_date))
UNION ALL SELECT 'weekend_share', count(*), avg((isodow(match_date) >= 6)::INT) FROM matches
UNION ALL SELECT 'region_concentration', coalesce(sum(n), 0)::BIGINT, max(n) / sum(n)
FROM (SELECT count(*) AS n FROM matches WHERE region_id IS NOT NULL GROUP BY region_id)
UNION ALL SELECT 'upset_rate', count(*), avg((won = (team_rating < opponent_rating))::INT)
FROM matches WHERE team_rating <> opponent_rating
UNION ALL SELECT 'median_margin', count(*), quantile_cont(abs(points_for - points_against), 0.5) FROM matches
UNION ALL SELECT 'repeat_opponent', count(*), avg(most / played) FROM players WHERE played > 0
UNION ALL SELECT 'shared_names', count(*), avg((namesakes > 1)::INT) FROM players WHERE name IS NOT NULL
UNION ALL SELECT 'elite_separation', count(rating), quantile_cont(rating, 0.99) - median(rating) FROM players
UNION ALL SELECT 'confidence_correlation', count(*),
    if(count(DISTINCT confidence_score) > 1 AND count(DISTINCT played) > 1, corr(confidence_score, played), NULL)
FROM players WHERE confidence_score BETWEEN 0 AND 1
