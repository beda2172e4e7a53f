"""Read-only data quality checks and profiles for source and curated tables."""
