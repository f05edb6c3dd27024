"""Batch jobs, organized by domain.

Each package contains DataFrame transforms, a ``queries`` module that applies them to the tables in
a data directory, and a ``sql`` module with equivalent DuckDB reference queries for the tests.
"""
