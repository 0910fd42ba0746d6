"""Data quality rules that validate a raw release before any downstream processing."""
