"""Data quality checks and traces for investigating discrepancies."""
