SELECT max(match_date) AS as_of_date FROM ${kept_matches}
