"""Statistical models for projections, gap filling and plausibility checks."""
