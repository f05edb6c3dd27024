"""Incremental updates for window metrics tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions import clock
from tickloom.operators.lookup import build_lookup
from tickloom.plans.models.metrics import window_metrics
from tickloom.plans.models.performance import performance_mart, window_hour
from tickloom.plans.models.staging import stage_metrics
from tickloom.sources import schemas
from tickloom.sources.arrivals import IncrementalRead
from tickloom.sources.schemas import WINDOW_KEY
from tickloom.sources.tables import VersionedTable
from tickloom.sources.warehouse import Warehouse


def compacted_metrics(warehouse: Warehouse) -> VersionedTable:
    """Return the table that stores each window's latest snapshot and snapshot count."""
    schema = {**schemas.RAW_TRADE_METRICS, "snapshot_rows": "bigint"}
    return warehouse.versioned_table("compacted_metrics", schema, WINDOW_KEY)


def backfilled_metrics(warehouse: Warehouse) -> VersionedTable:
    """Return the backfill table: one row per window, marked 'kept', 'replaced' or 'inserted'."""
    schema = {**schemas.WINDOW_METRICS, "action": "string"}
    return warehouse.versioned_table("backfilled_metrics", schema, WINDOW_KEY)


def incremental_mart(warehouse: Warehouse) -> VersionedTable:
    """Return the incremental performance mart table.

    Each row records its snapshot count and whether an incremental run ``refreshed`` it.
    """
    schema = {
        **schemas.PERFORMANCE_MART,
        "refreshed": "boolean",
        "snapshot_rows": "bigint",
    }
    return warehouse.versioned_table(
        "mart_performance_incremental", schema, ("symbol", "hour")
    )


def backfill(trades: DataFrame, table: VersionedTable) -> None:
    """Recompute every window that contains any of ``trades`` and upsert the full row."""
    existing = table.read().selectExpr(*WINDOW_KEY, "'replaced' AS action")
    recomputed = window_metrics(trades.filter("symbol IS NOT NULL"))
    table.upsert(
        recomputed.join(existing, [*WINDOW_KEY], "left").fillna({"action": "inserted"})
    )


def rebuild_hourly_mart(snapshots: DataFrame, table: VersionedTable) -> None:
    """Overwrite the incremental mart with a full rebuild from ``snapshots``."""
    table.replace(
        _mart_with_snapshot_counts(stage_metrics(snapshots)).withColumn(
            "refreshed", F.lit(False)
        )
    )


def refresh_changed_hours(snapshots: IncrementalRead, table: VersionedTable) -> None:
    """Recompute each (symbol, hour) with new snapshots, including late-arriving ones.

    The new files determine which hours to check. An hour has changed if it has more snapshots than
    the count stored in its mart row, so reruns and restarts are idempotent.
    """
    min_hour_micros = (
        snapshots.new.select(window_hour()).agg(F.unix_micros(F.min("hour"))).first()[0]
    )
    # The lower bound is pushed down to both scans so that they skip older files.
    min_hour = clock.from_micros(min_hour_micros)
    recent_metrics = stage_metrics(
        snapshots.rows.filter(F.col("window_start") >= min_hour)
    )
    recent_metrics = recent_metrics.withColumn("hour", window_hour())
    counts = recent_metrics.groupBy(*table.keys).agg(
        F.count("*").alias("snapshot_rows")
    )
    existing = table.read().filter(F.col("hour") >= min_hour)
    changed_keys = build_lookup(
        counts.join(existing, counts.columns, "left_anti").select(*table.keys)
    )
    if not changed_keys.is_empty:
        mart = _mart_with_snapshot_counts(
            recent_metrics.join(changed_keys.rows, list(table.keys), "left_semi")
        )
        table.upsert(mart.withColumn("refreshed", F.lit(True)))


def _mart_with_snapshot_counts(staged_metrics: DataFrame) -> DataFrame:
    return performance_mart(staged_metrics, snapshot_rows=F.count("*"))
