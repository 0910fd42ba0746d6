SELECT player_id FROM player_assessment_history WHERE player_id IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
