"""Orchestration of concurrent streams and the end-to-end pipeline from messages to marts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions import ticks
from tickloom.plans.models.build import build_all
from tickloom.plans.models.performance import window_hour
from tickloom.plans.serving import dashboards
from tickloom.sources.tables import AppendTable, VersionedTable
from tickloom.sources.topics import Feeds
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming import (
    aggregates,
    alerts,
    landing,
    matching,
    runner,
    sessions,
    snapshots,
)
from tickloom.streaming.runner import Pace


class StreamSpec(NamedTuple):
    """A stream's start function, sink table and source topics."""

    start: Callable[..., StreamingQuery]
    table: Callable[[Warehouse], AppendTable | VersionedTable]
    topics: Sequence[str] = ("trades",)


STREAMS = {
    "raw_trades": StreamSpec(landing.start_raw_trades, attrgetter("raw_trades")),
    "raw_quotes": StreamSpec(
        landing.start_raw_quotes, attrgetter("raw_quotes"), ["quotes"]
    ),
    "distinct_trades": StreamSpec(
        landing.start_distinct_trades, landing.distinct_trades
    ),
    "current_metrics": StreamSpec(
        aggregates.start_current_metrics, attrgetter("current_metrics")
    ),
    "metrics_log": StreamSpec(snapshots.start_metrics_log, attrgetter("metrics_log")),
    "quote_metrics": StreamSpec(
        aggregates.start_quote_metrics, aggregates.quote_metrics, ["quotes"]
    ),
    "minute_bars": StreamSpec(aggregates.start_minute_bars, aggregates.minute_bars),
    "latest_trades": StreamSpec(
        aggregates.start_latest_trades, aggregates.latest_trades
    ),
    "window_alerts": StreamSpec(alerts.start_window_alerts, alerts.window_alerts),
    "price_spikes": StreamSpec(alerts.start_price_spikes, alerts.price_spikes),
    "activity_sessions": StreamSpec(
        sessions.start_sessions, sessions.activity_sessions
    ),
    "matched_trades": StreamSpec(
        matching.start_matching, matching.matched_trades, ["trades", "quotes"]
    ),
}
MAIN_STREAMS = ("raw_trades", "current_metrics")


def run_streams(
    feeds: Feeds,
    warehouse: Warehouse,
    pace: Pace = runner.LIVE,
    stream_names: Sequence[str] = MAIN_STREAMS,
) -> None:
    """Run the given streams concurrently, stopping all of them if one fails.

    Defaults to the main job in live mode, which ingests raw trades and upserts current metrics.
    """
    start_fns = []
    for name in stream_names:
        spec, checkpoint = STREAMS[name], warehouse.checkpoint(name)
        topics = (getattr(feeds, topic) for topic in spec.topics)
        message_streams = [
            topic.stream(warehouse.spark, checkpoint) for topic in topics
        ]
        start_fns.append(partial(spec.start, *message_streams, warehouse, pace))
    runner.run(pace, *start_fns)


def register_stream_views(warehouse: Warehouse) -> None:
    """Register the current contents of each sink table as a temp view named after its stream."""
    for name, spec in STREAMS.items():
        spec.table(warehouse).read().createOrReplaceTempView(name)


def compact_stream_tables(warehouse: Warehouse) -> None:
    """Compact each versioned sink table into one commit. All streams must be stopped first."""
    for spec in STREAMS.values():
        if isinstance(table := spec.table(warehouse), VersionedTable):
            table.compact()


def run_messages_to_marts(feeds: Feeds, warehouse: Warehouse) -> None:
    """Ingest the trade message backlog, then build the views and marts from the stored data."""
    run_streams(feeds, warehouse, runner.BACKLOG)
    build_all(warehouse.read_source, warehouse)


def build_symbol_report(warehouse: Warehouse, tracked_symbols: DataFrame) -> DataFrame:
    """Return dashboard metrics and data quality failure counts for each stored symbol."""
    trades, metrics = map(warehouse.read_source, ("raw_trades", "raw_trade_metrics"))
    null_vwap_counts = metrics.groupBy("symbol").agg(
        F.count_if(F.isnull("vwap")).alias("unpriced")
    )
    overview_df = dashboards.build_mart_overview(warehouse.performance_mart.read())
    return (
        trades.filter("symbol IS NOT NULL")
        .groupBy("symbol")
        .agg(F.count_if(ticks.is_valid_trade()).alias("staged"))
        .join(overview_df, "symbol", "left")
        .join(null_vwap_counts, "symbol", "left")
        .join(
            tracked_symbols.selectExpr("symbol", "true AS is_tracked").distinct(),
            "symbol",
            "left",
        )
        .selectExpr(
            *overview_df.columns,
            "zeroifnull(unpriced) AS null_vwap_windows",
            "if(is_tracked, 0, staged) AS unaccepted_trades",
        )
    )


def build_hourly_summary(warehouse: Warehouse) -> DataFrame:
    """Return key performance metrics and anomaly counts per symbol and hour."""
    anomaly_counts = (
        warehouse.anomaly_mart.read()
        .groupBy("symbol", window_hour())
        .agg(F.count("*").alias("anomaly_windows"))
    )
    return (
        warehouse.performance_mart.read()
        .drop("avg_price", "avg_volatility_pct", "price_range")
        .join(anomaly_counts, ["symbol", "hour"], "left")
        .fillna({"anomaly_windows": 0})
    )
