"""Market tick analytics on Spark: streaming ingest, models, monitoring and research queries."""

__version__ = "0.1.0"
