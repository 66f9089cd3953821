"""Statistical models of generation and weather. Model fitting is deterministic."""
