"""Streams that ingest individual ticks into landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.plans.upkeep.trades import insert_new
from tickloom.sources import schemas
from tickloom.sources.messages import decode_quotes, decode_trades
from tickloom.sources.tables import AppendTable
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming import runner
from tickloom.streaming.runner import Pace


def distinct_trades(warehouse: Warehouse) -> AppendTable:
    """Return the table of deduplicated trades."""
    return warehouse.append_table("distinct_trades", schemas.RAW_TRADES)


def start_raw_trades(
    messages: DataFrame, warehouse: Warehouse, pace: Pace
) -> StreamingQuery:
    """Append every trade message, including invalid ones, to the raw trades table exactly once."""
    write_batch = _append_with_load_time(warehouse.raw_trades)
    return runner.start(
        "raw_trades", decode_trades(messages), "append", write_batch, warehouse, pace
    )


def start_raw_quotes(
    messages: DataFrame, warehouse: Warehouse, pace: Pace
) -> StreamingQuery:
    """Append every quote message, including invalid ones, to the raw quotes table exactly once."""
    write_batch = _append_with_load_time(warehouse.raw_quotes)
    return runner.start(
        "raw_quotes", decode_quotes(messages), "append", write_batch, warehouse, pace
    )


def start_distinct_trades(
    messages: DataFrame, warehouse: Warehouse, pace: Pace
) -> StreamingQuery:
    """Deduplicate and append trades that have a non-null symbol and event time.

    Batches are deduplicated against the target table. Streaming state would either grow without
    bound or need a watermark, which would drop late trades.
    """
    trades = decode_trades(messages).dropna(subset=["symbol", "event_time"])

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        insert_new(batch_df, distinct_trades(warehouse), load_id)

    return runner.start(
        "distinct_trades", trades, "append", write_batch, warehouse, pace
    )


def _append_with_load_time(table: AppendTable) -> runner.BatchWriter:
    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        table.append(batch_df.withColumn("loaded_at", F.current_timestamp()), load_id)

    return write_batch
