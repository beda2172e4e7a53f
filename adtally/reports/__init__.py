"""Read-only media reports over the source and curated tables."""
