"""Serving layer for applications and dashboards: lookups, JSON responses and chart data."""
