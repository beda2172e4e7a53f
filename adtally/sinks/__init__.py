"""Output sinks: staging tables, curated tables, CSV files and HTML documents."""
