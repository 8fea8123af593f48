"""Data quality checks, quality gates, and schema and load monitoring."""
