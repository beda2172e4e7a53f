"""Run planning: date ranges, datasets and checks."""
