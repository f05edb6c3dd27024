"""Query entry points that run the models on the tables in a data directory."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans.models import anomalies, backtest, build, metrics
from tickloom.plans.models.staging import stage_metrics
from tickloom.sources import raw
from tickloom.sources.warehouse import Warehouse

PREVIOUS_REFRESH = datetime(2026, 1, 12, tzinfo=timezone.utc)


def trade_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sliding-window VWAP metrics over all stored trades with the streaming job's logic."""
    return metrics.window_metrics(raw.trades(spark, data_dir))


def stg_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of valid trades with their ``trade_value``."""
    return build.STG_TRADES.build(raw.trades(spark, data_dir))


def stg_trade_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of window snapshots with their price range and volatility."""
    return build.STG_METRICS.build(raw.read_metric_snapshots(spark, data_dir))


def mart_symbol_performance(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the hourly performance mart."""
    staged = stage_metrics(raw.read_metric_snapshots(spark, data_dir))
    return build.PERFORMANCE.build(staged, Warehouse(spark, warehouse_dir))


def mart_anomalies(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the mart of windows over two standard deviations from their symbol's mean."""
    staged = stage_metrics(raw.read_metric_snapshots(spark, data_dir))
    return build.ANOMALIES.build(staged, Warehouse(spark, warehouse_dir))


def build_models(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build both staging views and both marts, and report their row counts."""
    read_source = partial(raw.read_table, spark, data_dir)
    return build.build_report(
        build.build_all(read_source, Warehouse(spark, warehouse_dir))
    )


def symbol_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's anomaly baseline: the mean and standard deviation of window VWAPs."""
    return anomalies.baselines(
        stage_metrics(raw.read_metric_snapshots(spark, data_dir))
    )


def anomaly_flags(
    spark: SparkSession, data_dir: str, sigmas: float = anomalies.SIGMAS
) -> DataFrame:
    """Return each window snapshot with its signed z-score and anomaly flag."""
    scored = anomalies.score_windows(
        stage_metrics(raw.read_metric_snapshots(spark, data_dir)), sigmas
    )
    return scored.select(
        "symbol", "window_start", "processed_at", "vwap", "z_score", "is_anomaly"
    )


def mart_anomalies_changes(
    spark: SparkSession, data_dir: str, old_until: datetime = PREVIOUS_REFRESH
) -> DataFrame:
    """Return the windows added to or removed from the anomaly mart since an earlier refresh."""
    staged = stage_metrics(raw.read_metric_snapshots(spark, data_dir))
    return anomalies.find_anomaly_changes(staged, old_until)


def anomaly_backtest(
    spark: SparkSession, data_dir: str, sigmas: float = anomalies.SIGMAS
) -> DataFrame:
    """Return the anomalies at each 15-minute refresh and their subsequent mean reversion."""
    return backtest.backtest(raw.read_metric_snapshots(spark, data_dir), sigmas)


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping or adjacent anomalous windows into one episode per price move."""
    return anomalies.build_anomaly_episodes(
        stage_metrics(raw.read_metric_snapshots(spark, data_dir))
    )


def anomaly_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the individual trades within anomalous windows."""
    return anomalies.find_trades_in_anomalies(raw.timed_trades(spark, data_dir))
