"""Queries that stream a data folder's captured topics to completion and return the output table.

The backlog available when a stream starts is read as one batch, so none of it is late. Queries
that take ``deliveries`` instead replay the topic in that many batches, with restarts in between.
Rerunning a query on the same ``warehouse_dir`` resumes it from its checkpoint.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans.quality import checks, refresh
from tickloom.sources import raw, topics
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming import aggregates, alerts, ingest, landing, matching, sessions
from tickloom.streaming.replay import DEFAULT_NUM_BATCHES, replay, replay_files
from tickloom.streaming.runner import BACKLOG, CATCH_UP

RESTART_AT = datetime(2026, 1, 16, 18, 0, 15, tzinfo=timezone.utc)


def stream_trades_and_metrics(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest raw trades and update the sliding-window VWAP metrics."""
    warehouse = Warehouse(spark, warehouse_dir)
    ingest.run_streams(topics.folder_feeds(data_dir), warehouse, CATCH_UP)
    return warehouse.current_metrics.read().drop("processed_at")


def messages_to_marts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load trade messages through raw and staging into both marts; return an hourly summary."""
    warehouse = Warehouse(spark, warehouse_dir)
    ingest.run_messages_to_marts(topics.folder_feeds(data_dir), warehouse)
    return ingest.build_hourly_summary(warehouse)


def live_warehouse_report(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load, rebuild and test a warehouse; return metrics and failing row counts per symbol.

    The six data test results are logged and stored. If ``strict``, failures raise ``ChecksFailed``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    tracked_symbols = raw.tracked_symbols(spark, data_dir)
    ingest.run_messages_to_marts(topics.folder_feeds(data_dir), warehouse)
    test_results = refresh.run_data_tests(warehouse, tracked_symbols)
    if strict:
        checks.require_passed(test_results)
    return ingest.build_symbol_report(warehouse, tracked_symbols)


def stream_raw_trades(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Ingest every trade message into the raw trades table exactly once, across restarts."""
    warehouse = Warehouse(spark, warehouse_dir)
    replay_files(
        landing.start_raw_trades,
        topics.folder_feeds(data_dir).trades,
        warehouse,
        deliveries,
    )
    return warehouse.raw_trades.read().drop("loaded_at")


def stream_raw_quotes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest every quote message into the raw quotes table exactly once."""
    warehouse = Warehouse(spark, warehouse_dir)
    ingest.run_streams(
        topics.folder_feeds(data_dir), warehouse, CATCH_UP, ["raw_quotes"]
    )
    return warehouse.raw_quotes.read().drop("loaded_at")


def stream_dedup_trades(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate the trade stream and store the distinct trades."""
    warehouse = Warehouse(spark, warehouse_dir)
    ingest.run_streams(
        topics.folder_feeds(data_dir), warehouse, CATCH_UP, ["distinct_trades"]
    )
    return landing.distinct_trades(warehouse).read().drop("loaded_at")


def stream_metrics_snapshot_log(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    starting_offsets: str = "earliest",
) -> DataFrame:
    """Append a snapshot of each changed window to the metrics log per 30-second interval.

    With 'latest', a new warehouse skips existing messages and logs only those found by later runs.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    feeds = topics.folder_feeds(data_dir, starting_offsets)
    ingest.run_streams(feeds, warehouse, CATCH_UP, ["metrics_log"])
    return warehouse.metrics_log.read()


def stream_metrics_late_restart(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    restart_at: datetime = RESTART_AT,
) -> DataFrame:
    """Compute window metrics across a restart, after which trades in closed windows are dropped."""
    warehouse = Warehouse(spark, warehouse_dir)
    messages = raw.trade_messages(spark, data_dir)
    replay(aggregates.start_current_metrics, messages, warehouse, [restart_at])
    return warehouse.current_metrics.read().select(
        "window_start", "window_end", "symbol", "vwap", "total_volume", "trade_count"
    )


def stream_quote_metrics(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update sliding-window spread and mid-price metrics from the quote stream."""
    warehouse = Warehouse(spark, warehouse_dir)
    ingest.run_streams(
        topics.folder_feeds(data_dir), warehouse, CATCH_UP, ["quote_metrics"]
    )
    return aggregates.quote_metrics(warehouse).read()


def stream_minute_bars(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Emit each one-minute price bar once, after the watermark finalizes it."""
    warehouse = Warehouse(spark, warehouse_dir)
    ingest.run_streams(
        topics.folder_feeds(data_dir), warehouse, CATCH_UP, ["minute_bars"]
    )
    return aggregates.minute_bars(warehouse).read()


def stream_latest_trades(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Track the latest valid trade per symbol, even when trades arrive out of order."""
    warehouse = Warehouse(spark, warehouse_dir)
    topic = topics.folder_feeds(data_dir).trades
    replay_files(aggregates.start_latest_trades, topic, warehouse, deliveries)
    return aggregates.latest_trades(warehouse).read()


def stream_anomaly_alerts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Flag live windows that are outliers against the symbol's historical baseline."""
    warehouse = Warehouse(spark, warehouse_dir)
    if not alerts.alert_baselines(warehouse).exists():
        alerts.store_baselines(raw.read_metric_snapshots(spark, data_dir), warehouse)
    ingest.run_streams(
        topics.folder_feeds(data_dir), warehouse, BACKLOG, ["window_alerts"]
    )
    return alerts.window_alerts(warehouse).read()


def stream_price_spikes(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Flag individual trades that are outliers against the symbol's previous 20 prices."""
    warehouse = Warehouse(spark, warehouse_dir)
    replay(
        alerts.start_price_spikes,
        raw.trade_messages(spark, data_dir),
        warehouse,
        deliveries,
    )
    return alerts.price_spikes(warehouse).read()


def stream_activity_sessions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Sessionize each symbol's trades, splitting on inactivity gaps of over ten minutes."""
    warehouse = Warehouse(spark, warehouse_dir)
    ingest.run_streams(
        topics.folder_feeds(data_dir), warehouse, CATCH_UP, ["activity_sessions"]
    )
    return sessions.activity_sessions(warehouse).read()


def stream_trade_quote_match(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Join each streamed trade to the prevailing streamed quote as of its event time."""
    warehouse = Warehouse(spark, warehouse_dir)
    ingest.run_streams(
        topics.folder_feeds(data_dir), warehouse, CATCH_UP, ["matched_trades"]
    )
    return matching.matched_trades(warehouse).read()
