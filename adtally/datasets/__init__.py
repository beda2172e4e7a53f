"""Lazy transformations that build each curated table from the warehouse."""
