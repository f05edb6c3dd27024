"""Sessionize each symbol's trades by inactivity gap."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions import clock, ticks
from tickloom.operators.keyed import anti_join
from tickloom.operators.spans import merge_spans
from tickloom.sources.folders import cached
from tickloom.sources.messages import decode_trade_prices
from tickloom.sources.tables import VersionedTable
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming import runner
from tickloom.streaming.runner import Pace

SESSION_GAP = timedelta(minutes=10)

SESSION = {
    "symbol": "string",
    "first_time": "timestamp",
    "last_time": "timestamp",
    "trade_count": "bigint",
    "total_volume": "bigint",
}


def activity_sessions(warehouse: Warehouse) -> VersionedTable:
    """Return the table of sessions per symbol, including open sessions."""
    return warehouse.versioned_table(
        "activity_sessions", SESSION, ["symbol", "first_time"]
    )


def start_sessions(
    messages: DataFrame, warehouse: Warehouse, pace: Pace
) -> StreamingQuery:
    """Start the stream that updates the sessions table.

    Spark's session windows emit a session only after it closes, and drop late trades. Using the
    table as state keeps open sessions visible and lets a late trade merge two sessions.
    """
    trades = decode_trade_prices(messages).filter(ticks.is_timed_trade())

    def write_batch(batch: DataFrame, load_id: str) -> None:
        merge_sessions(batch, activity_sessions(warehouse), load_id)

    trades = trades.select("symbol", "event_time", "trade_size")
    return runner.start(
        "activity_sessions", trades, "append", write_batch, warehouse, pace
    )


def merge_sessions(
    trades: DataFrame,
    table: VersionedTable,
    load_id: str,
    max_gap: timedelta = SESSION_GAP,
) -> None:
    """Merge a batch into the sessions within ``max_gap`` of it and delete superseded sessions."""
    if table.last_label() == load_id:
        return
    # Trades in the same time bucket of width max_gap always belong to the same session.
    partial_sessions = (
        trades.groupBy("symbol", clock.floor_time("event_time", max_gap))
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.count("*").alias("trade_count"),
            F.sum("trade_size").alias("total_volume"),
        )
        .select(*SESSION)
    )
    with cached(partial_sessions):
        min_micros = partial_sessions.agg(F.unix_micros(F.min("first_time"))).first()[0]
        if min_micros is None:
            return
        is_recent = F.col("last_time") >= clock.from_micros(
            min_micros - clock.micros(max_gap)
        )
        merge_bounds = partial_sessions.groupBy("symbol").agg(
            clock.shift(F.min("first_time"), -max_gap).alias("reach_from"),
            clock.shift(F.max("last_time"), max_gap).alias("reach_to"),
        )
        candidates = (
            table.read(is_recent)
            .join(merge_bounds, "symbol")
            .filter("last_time >= reach_from AND first_time <= reach_to")
            .select(*SESSION)
        )
        agg_exprs = [
            F.sum(name).alias(name) for name in ("trade_count", "total_volume")
        ]
        merged = merge_spans(
            partial_sessions.unionByName(candidates), ["symbol"], max_gap, agg_exprs
        )
        table.upsert(merged, load_id, remove=anti_join(candidates, merged, table.keys))
