"""Data sources and sinks: topics, raw tables and the warehouse."""
