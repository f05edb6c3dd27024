"""The warehouse directory, which stores all job output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources import raw, schemas
from tickloom.sources.folders import Folder, new_scratch_folder
from tickloom.sources.schemas import Schema
from tickloom.sources.tables import AppendTable, VersionedTable


class Warehouse:
    """Tables and streaming checkpoints under one root directory.

    Append-only tables follow the data directory naming convention, so a warehouse populated by
    the streams can serve as input to the batch jobs. If ``root`` is omitted, a new warehouse is
    created in the session's shared directory.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (
            Folder(spark, str(root)) if root else new_scratch_folder(spark, "warehouse")
        )
        self.raw_trades = self.append_table("raw_trades", schemas.RAW_TRADES)
        self.raw_quotes = self.append_table("raw_quotes", schemas.RAW_QUOTES)
        self.metrics_log = self.append_table(
            "raw_trade_metrics", schemas.RAW_TRADE_METRICS, "window_start"
        )
        self.current_metrics = self.versioned_table(
            "current_metrics", schemas.RAW_TRADE_METRICS, schemas.WINDOW_KEY
        )
        self.performance_mart = self.versioned_table(
            "mart_symbol_performance", schemas.PERFORMANCE_MART, ("symbol", "hour")
        )
        self.anomaly_mart = self.versioned_table("mart_anomalies", schemas.ANOMALY_MART)

    def read_source(self, name: str) -> DataFrame:
        """Read a raw table written by the streams, using its data directory table name.

        Metrics come from the current metrics table if it exists, and otherwise from the log.
        """
        if name == "raw_trade_metrics" and self.current_metrics.exists():
            return self.current_metrics.read()
        tables = {
            "raw_trades": self.raw_trades,
            "raw_quotes": self.raw_quotes,
            "raw_trade_metrics": self.metrics_log,
        }
        return tables[name].read()

    def append_table(
        self, name: str, schema: Schema, time_column: str = "event_time"
    ) -> AppendTable:
        """Return the append-only table ``name``, partitioned by the UTC date of ``time_column``."""
        folder = Folder(self.spark, raw.table_path(self.root.path, name))
        return AppendTable(folder, schema, time_column)

    def versioned_table(
        self, name: str, schema: Schema, keys: Sequence[str] = ()
    ) -> VersionedTable:
        """Return the versioned table ``name``, which can be overwritten or upserted by ``keys``."""
        return VersionedTable(self.root / name, schema, keys)

    def obsolete_paths(self) -> list[str]:
        """List directories that new readers no longer need, across all versioned tables."""
        tables = (self.versioned_table(name, {}) for name in self.root.names())
        return [path for table in tables for path in table.obsolete_paths()]

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location where a stream persists its offsets and state."""
        return (self.root / "checkpoints" / stream_name).path
