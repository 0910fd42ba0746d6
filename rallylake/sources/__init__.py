"""Source data ingestion and table storage."""
