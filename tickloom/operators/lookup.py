"""Lookup tables for joining a DataFrame to its own aggregates, such as per-symbol statistics."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.sources.folders import materialize

BROADCAST_THRESHOLD_BYTES = 64 * 2**20


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with size flags; ``rows`` is the DataFrame to join against."""

    rows: DataFrame
    is_empty: bool
    is_broadcast: bool


def build_lookup(
    summary: DataFrame, max_broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> Lookup:
    """Materialize ``summary`` and add a broadcast hint if its measured size is within the limit.

    Joining directly to the aggregation would shuffle the large side by key, and AQE can't split
    skewed partitions in that plan. Once materialized, a small summary is broadcast, which avoids
    shuffling the large side, and a large one uses a regular join where AQE can handle skew.
    """
    materialized = materialize(summary)
    row_bytes = F.octet_length(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}))
    total_bytes = materialized.agg(F.sum(row_bytes)).first()[0] or 0
    can_broadcast = total_bytes <= max_broadcast_bytes
    return Lookup(
        F.broadcast(materialized) if can_broadcast else materialized,
        total_bytes == 0,
        can_broadcast,
    )
