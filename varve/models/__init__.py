"""Statistical models fitted on data lake tables."""
