"""Silver layer: conformed entities, cross-entity checks and views."""
