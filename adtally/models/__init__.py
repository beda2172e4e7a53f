"""Statistical models of delivery, audiences and products, fitted on aggregates, not raw rows."""
