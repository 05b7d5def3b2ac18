"""Data quality checks and fixes for operational data."""
