"""Lookup and dashboard queries over the tables in a data directory.

If ``marts_dir`` points to a warehouse with prebuilt marts, lookups read the materialized mart.
Otherwise they compute the required rows from the raw metrics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans.models.anomalies import anomaly_mart
from tickloom.plans.models.performance import filter_latest_hours, performance_mart
from tickloom.plans.models.staging import stage_metrics
from tickloom.plans.serving import dashboards, lookups, responses
from tickloom.sources import raw
from tickloom.sources.warehouse import Warehouse


def symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct symbols in the raw trades."""
    return lookups.symbols(raw.trades(spark, data_dir))


def latest_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price and timestamp of the latest raw trade for each symbol."""
    return lookups.latest_trades(raw.trades(spark, data_dir))


def recent_performance(
    spark: SparkSession, data_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Return the 50 most recent hourly performance rows across all symbols."""
    if marts_dir:
        return lookups.recent_performance(
            Warehouse(spark, marts_dir).performance_mart.read()
        )
    snapshots = filter_latest_hours(
        _load_staged_metrics(spark, data_dir), lookups.RECENT_ROWS
    )
    return lookups.recent_performance(performance_mart(snapshots))


def performance_by_symbol(
    spark: SparkSession,
    data_dir: str,
    symbol: str = "qzvx",
    required: bool = False,
    marts_dir: str | None = None,
) -> DataFrame:
    """Return a symbol's 24 most recent hourly rows. If ``required``, an unknown symbol raises."""
    mart = _load_performance_mart(spark, data_dir, marts_dir)
    return lookups.get_symbol_performance(mart, symbol, required=required)


def recent_anomalies(
    spark: SparkSession, data_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Return the 50 most recent rows of the anomaly mart."""
    if marts_dir:
        return lookups.get_recent_anomalies(
            Warehouse(spark, marts_dir).anomaly_mart.read()
        )
    return lookups.get_recent_anomalies(
        anomaly_mart(_load_staged_metrics(spark, data_dir))
    )


def performance_responses(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    marts_dir: str | None = None,
) -> DataFrame:
    """Precompute and store the JSON performance response for each tracked symbol."""
    responses_df = responses.performance_responses(
        _load_performance_mart(spark, data_dir, marts_dir),
        raw.tracked_symbols(spark, data_dir),
    )
    return _store_responses(responses_df, "performance_responses", warehouse_dir)


def latest_trade_responses(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Precompute and store the JSON latest-trade response for each tracked symbol."""
    responses_df = responses.latest_trade_responses(
        latest_trades(spark, data_dir), raw.tracked_symbols(spark, data_dir)
    )
    return _store_responses(responses_df, "latest_trade_responses", warehouse_dir)


def dashboard_by_symbol(
    spark: SparkSession, data_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Return per-symbol chart data: average VWAP, total volume, price range and volatility."""
    if marts_dir:
        return dashboards.build_mart_overview(
            Warehouse(spark, marts_dir).performance_mart.read()
        )
    return dashboards.build_symbol_overview(_load_staged_metrics(spark, data_dir))


def volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traded volume and value by day, exchange and symbol, with subtotals."""
    return dashboards.compute_volume_rollup(raw.timed_trades(spark, data_dir))


def top_movers(
    spark: SparkSession, data_dir: str, places: int = dashboards.MOVERS_PER_HOUR
) -> DataFrame:
    """Return the top gainers and losers for each hour."""
    return dashboards.top_movers(raw.timed_trades(spark, data_dir), places)


def _load_staged_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_metrics(raw.read_metric_snapshots(spark, data_dir))


def _load_performance_mart(
    spark: SparkSession, data_dir: str, marts_dir: str | None
) -> DataFrame:
    if marts_dir:
        return Warehouse(spark, marts_dir).performance_mart.read()
    return performance_mart(_load_staged_metrics(spark, data_dir))


def _store_responses(
    df: DataFrame, table_name: str, warehouse_dir: str | None
) -> DataFrame:
    table = Warehouse(df.sparkSession, warehouse_dir).versioned_table(
        table_name, responses.RESPONSE_SCHEMA
    )
    table.replace(df)
    return table.read()
