"""Gold layer: analytical data products, from match facts to team recommendations and their explanations."""
