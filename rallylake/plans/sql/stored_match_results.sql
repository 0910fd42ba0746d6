SELECT * FROM ${match_results}
