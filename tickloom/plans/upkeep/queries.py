"""Maintenance jobs over the tables in a data directory."""

from __future__ import annotations

import uuid
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions import clock
from tickloom.plans.models.metrics import get_latest_snapshots
from tickloom.plans.upkeep import trades, windows
from tickloom.sources import messages, raw, schemas, topics
from tickloom.sources.arrivals import arrivals
from tickloom.sources.warehouse import Warehouse

FIRST_BUILD_UNTIL = datetime(2026, 1, 12, 14, 45, tzinfo=timezone.utc)


def parse_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the captured trade messages, preserving their partition and offset."""
    return messages.decode_trades(
        raw.trade_messages(spark, data_dir), list(schemas.MESSAGE_ID)
    )


def parse_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the captured quote messages, preserving their partition and offset."""
    return messages.decode_quotes(
        raw.quote_messages(spark, data_dir), list(schemas.MESSAGE_ID)
    )


def publish_ticks(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    kafka_servers: str | None = None,
) -> DataFrame:
    """Publish stored trades and quotes to Kafka if configured, otherwise to warehouse topics."""
    if kafka_servers:
        trade_topic, quote_topic = topics.kafka_feeds(kafka_servers)
    else:
        trade_topic, quote_topic = topics.folder_feeds(
            Warehouse(spark, warehouse_dir).root.path
        )
    trade_topic.publish(messages.encode(raw.trades(spark, data_dir), schemas.TRADE))
    quote_topic.publish(messages.encode(raw.quotes(spark, data_dir), schemas.QUOTE))
    published = trade_topic.read(spark).unionByName(quote_topic.read(spark))
    return published.selectExpr(
        "topic", "string(msg_key) msg_key", "string(msg_value) msg_value"
    )


def trades_merge_new(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reload the trade topic into the raw table and return the newly inserted trades.

    A warehouse with no prior loads is first seeded with the trades from the data directory.
    """
    table = Warehouse(spark, warehouse_dir).raw_trades
    if not (init_marker := table.folder / "_started").exists():
        if table.read(loads=F.col("load_id") != "initial").isEmpty():
            table.append(raw.trades(spark, data_dir), "initial")
        init_marker.write_bytes(b"")
    load_id = f"reload-{uuid.uuid4().hex}"
    decoded = messages.decode_trades(raw.trade_messages(spark, data_dir))
    trades.insert_new(decoded.dropna(how="all"), table, load_id)
    return table.read(loads=F.col("load_id") == load_id).drop("loaded_at")


def trades_daily_archive(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Archive deduplicated raw trades, partitioned by date, for ``day`` or for all dates."""
    folder = Warehouse(spark, warehouse_dir).root / "trades_archive"
    trades.write_archive(raw.trades(spark, data_dir), folder, day)
    return trades.read_archive(folder)


def metrics_compaction(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compact the window snapshot log to the latest row per symbol and window."""
    table = windows.compacted_metrics(Warehouse(spark, warehouse_dir))
    table.replace(get_latest_snapshots(raw.read_metric_snapshots(spark, data_dir)))
    return table.read()


def metrics_backfill_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Recompute windows from the stored trades and upsert them into the compacted metrics."""
    table = windows.backfilled_metrics(Warehouse(spark, warehouse_dir))
    if not table.exists():
        latest_snapshots = get_latest_snapshots(
            raw.read_metric_snapshots(spark, data_dir)
        )
        table.replace(latest_snapshots.withColumn("action", F.lit("kept")))
    windows.backfill(raw.trades(spark, data_dir), table)
    return table.read()


def mart_performance_incremental(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first_build_until: datetime = FIRST_BUILD_UNTIL,
) -> DataFrame:
    """Incrementally refresh the performance mart, replacing only hours with new snapshots.

    If the mart doesn't exist, it is first built from snapshots processed before
    ``first_build_until``.
    """
    table = windows.incremental_mart(Warehouse(spark, warehouse_dir))
    with arrivals(data_dir, "raw_trade_metrics", table) as snapshots:
        if not table.exists():
            is_before_cutoff = F.col("processed_at") < clock.timestamp_lit(
                first_build_until
            )
            windows.rebuild_hourly_mart(snapshots.rows.filter(is_before_cutoff), table)
        windows.refresh_changed_hours(snapshots, table)
    return table.read().drop("snapshot_rows")
