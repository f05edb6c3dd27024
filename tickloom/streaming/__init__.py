"""Structured Streaming jobs.

Each ``start_*`` function takes message streams, a warehouse and a ``Pace``, and returns the
running query. Offsets and state are checkpointed in the warehouse, so jobs resume on restart.
"""
