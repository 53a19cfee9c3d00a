"""Read-only data quality checks and profiling for staged and stored tables."""
