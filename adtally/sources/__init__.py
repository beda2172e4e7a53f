"""Table definitions, locations and readers."""
