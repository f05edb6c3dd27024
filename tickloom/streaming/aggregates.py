"""Streaming aggregations backed by Spark's state store.

Partial aggregation runs before the shuffle, so a hot symbol shuffles one row per task and window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions import clock, ticks
from tickloom.plans.market.bars import bar_aggregates
from tickloom.plans.market.quotes import window_spreads
from tickloom.plans.models.metrics import window_metrics
from tickloom.sources.messages import (
    decode_trades,
    decode_quote_prices,
    decode_trade_prices,
)
from tickloom.sources.schemas import WINDOW_KEY
from tickloom.sources.tables import AppendTable, VersionedTable
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming import runner
from tickloom.streaming.runner import Pace

QUOTE_METRICS = {
    "symbol": "string",
    "window_start": "timestamp",
    "avg_spread": "double",
    "min_spread": "double",
    "max_spread": "double",
    "avg_mid": "double",
    "quote_count": "bigint",
}
MINUTE_BAR = {
    "symbol": "string",
    "bar_start": "timestamp",
    "open_price": "double",
    "high_price": "double",
    "low_price": "double",
    "close_price": "double",
    "total_volume": "bigint",
    "trade_count": "bigint",
}
LATEST_TRADE = {
    "symbol": "string",
    "latest_price": "double",
    "latest_timestamp": "timestamp",
    "trade_count": "bigint",
}


def quote_metrics(warehouse: Warehouse) -> VersionedTable:
    """Return the table of current spread metrics per symbol and window."""
    return warehouse.versioned_table("quote_metrics", QUOTE_METRICS, WINDOW_KEY)


def minute_bars(warehouse: Warehouse) -> AppendTable:
    """Return the table of finalized one-minute OHLCV bars."""
    return warehouse.append_table("minute_bars", MINUTE_BAR, "bar_start")


def latest_trades(warehouse: Warehouse) -> VersionedTable:
    """Return the table of each symbol's latest valid trade."""
    return warehouse.versioned_table("latest_trades", LATEST_TRADE, ["symbol"])


def start_current_metrics(
    messages: DataFrame, warehouse: Warehouse, pace: Pace
) -> StreamingQuery:
    """Start a stream that upserts VWAP metrics by symbol and window."""

    @runner.unless_empty
    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        timestamped_df = batch_df.withColumn("processed_at", F.current_timestamp())
        warehouse.current_metrics.upsert(timestamped_df, load_id)

    metrics_df = pace.windowed(decode_trade_prices(messages), window_metrics)
    return runner.start(
        "current_metrics", metrics_df, "update", write_batch, warehouse, pace
    )


def start_quote_metrics(
    messages: DataFrame, warehouse: Warehouse, pace: Pace
) -> StreamingQuery:
    """Start a stream that upserts spread and mid-price metrics by symbol and window."""
    metrics_df = pace.windowed(
        decode_quote_prices(messages).filter(ticks.is_valid_quote()), window_spreads
    )
    write_batch = runner.unless_empty(quote_metrics(warehouse).upsert)
    return runner.start(
        "quote_metrics", metrics_df, "update", write_batch, warehouse, pace
    )


def start_minute_bars(
    messages: DataFrame, warehouse: Warehouse, pace: Pace
) -> StreamingQuery:
    """Start a stream that appends each one-minute bar once, after the watermark finalizes it."""
    if pace.lateness is None:
        raise ValueError("bars only close under a lateness limit")
    bars = pace.windowed(
        decode_trade_prices(messages).filter(ticks.is_timed_trade()),
        _aggregate_minute_bars,
    )
    write_batch = runner.unless_empty(minute_bars(warehouse).append)
    return runner.start("minute_bars", bars, "append", write_batch, warehouse, pace)


def start_latest_trades(
    messages: DataFrame, warehouse: Warehouse, pace: Pace
) -> StreamingQuery:
    """Upsert each symbol's latest trade. State is one row per symbol, so no watermark is needed."""
    latest_trade = ticks.last_reported_trade()
    latest_df = (
        decode_trades(messages)
        .filter(ticks.is_timed_trade())
        .groupBy("symbol")
        .agg(
            latest_trade["price"].alias("latest_price"),
            latest_trade["event_time"].alias("latest_timestamp"),
            F.count("*").alias("trade_count"),
        )
    )
    write_batch = runner.unless_empty(latest_trades(warehouse).upsert)
    return runner.start(
        "latest_trades", latest_df, "update", write_batch, warehouse, pace
    )


def _aggregate_minute_bars(trades: DataFrame) -> DataFrame:
    return (
        trades.groupBy(
            "symbol", F.window("event_time", clock.format_duration(clock.MINUTE))
        )
        .agg(*bar_aggregates())
        .withColumn("bar_start", F.col("window.start"))
        .select(*MINUTE_BAR)
    )
