"""Data quality checks, feed monitoring and reconciliation."""
