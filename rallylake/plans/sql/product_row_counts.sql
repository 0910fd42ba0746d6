SELECT 'match_sides' AS product, count(*) AS row_count FROM ${match_sides}
UNION ALL SELECT 'player_matches', count(*) FROM ${player_matches}
UNION ALL SELECT 'resolve_side_teams', count(*) FROM ${resolve_side_teams}
UNION ALL SELECT 'rating_events', count(*) FROM ${rating_events}
UNION ALL SELECT 'rating_history', count(*) FROM ${rating_history}
UNION ALL SELECT 'current_ratings', count(*) FROM ${current_ratings}
UNION ALL SELECT 'player_form_features', count(*) FROM ${player_form_features}
UNION ALL SELECT 'player_development', count(*) FROM ${player_development}
UNION ALL SELECT 'team_form_features', count(*) FROM ${team_form_features}
UNION ALL SELECT 'partnership_effectiveness', count(*) FROM ${partnership_effectiveness}
UNION ALL SELECT 'player_data_confidence', count(*) FROM ${player_confidence_scores}
UNION ALL SELECT 'team_data_confidence', count(*) FROM ${team_confidence_scores}
UNION ALL SELECT 'match_training_set', count(*) FROM ${match_training_set}
UNION ALL SELECT 'baseline_predictions', count(*) FROM ${baseline_predictions}
UNION ALL SELECT 'model_metrics', count(*) FROM ${model_metrics}
UNION ALL SELECT 'player_scorecards', count(*) FROM ${player_scorecards}
UNION ALL SELECT 'national_rankings', count(*) FROM ${national_rankings}
UNION ALL SELECT 'team_scorecards', count(*) FROM ${team_scorecards}
UNION ALL SELECT 'team_candidates', count(*) FROM ${team_candidates}
UNION ALL SELECT 'team_recommendations', count(*) FROM ${team_recommendations}
UNION ALL SELECT 'selection_sensitivity', count(*) FROM ${selection_sensitivity}
UNION ALL SELECT 'recommendation_explanations', count(*) FROM ${explanation_facts}
