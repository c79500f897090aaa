"""Data quality checks and profiling for the raw tables. These only report and never modify the data."""
